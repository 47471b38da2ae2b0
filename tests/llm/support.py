"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Synthetic texts covering edge cases in word splitting and character handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "  Two  WORDS ",
    "ÉCOLE École école\u00a0nbsp\u2003em\u0085next\x1cfile",
    "nul\0inside and \ufeffmark ▁ literal▁mark",
    "😀 漢字かな 𝒳 e\u0301 \u0301 ΟΔΟΣ İ",
    "line\nline\n\n \n \nline\r\nline",
    "same " * 300,
    "x" * 5000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document cut repeats key hash words fingerprint kept leader piece a.b".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(seed, length=120, syllables="ka lo mi ne su ta ri po de an"):
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    vocab_rng = random.Random(syllables)
    text_rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(syllables.split(), k=vocab_rng.randint(1, 4)))
        for _ in range(3000)
    ]
    words = text_rng.choices(
        vocab, [1 / rank for rank in range(1, len(vocab) + 1)], k=length
    )
    return " ".join(word + "." * (text_rng.random() < 0.1) for word in words)


def to_documents_table(rows):
    """Build an Arrow documents table from texts or ``(doc_id, text[, lang])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, lang[0] if lang else "xx", "made-up", text and len(text) or 0)
        for doc_id, text, *lang in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def make_corpus_df(spark, rows, partitions=3):
    return spark.createDataFrame(to_documents_table(rows)).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(data_dir, rows):
    """Write a documents table with :data:`CONFLICTING_COLUMNS` added and return its directory."""
    table = to_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_matches_sql(result, data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
