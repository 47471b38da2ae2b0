"""Convert raw documents into training sequences: filter, deduplicate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from footfall.llm import packing, pii, quality, simhash, substrings
from footfall.llm.corpus import shuffles_freed
from footfall.llm.queries import END_ID, PACKING_TOKENIZER, read_table, tokenizer_path
from footfall.sinks.scratch import release, stage_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their language's perplexity band."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that this leaves empty."""
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    should_keep = (size("removed") == 0) | (col("text") != "")
    # With a plain filter, Spark would process every text twice, in a second Python worker.
    return _with_new_text(
        deduped_df.select(inline(when(should_keep, array(struct("text", "row")))))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII match with a placeholder naming its type."""
    text = col("text")
    redacted = pii.redact(text, pii.find_personal_data(text)).alias("text")
    return _with_new_text(docs.select(redacted, struct("*").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into sequences whose lengths are powers of two."""
    return packing.pack(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with shuffles_freed(spark):
            previous_docs, docs = docs, stage_result(stage_fn, spark, docs, sf_dir)
        release(previous_docs)
    return docs


def _with_new_text(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, using the top-level ``text`` and updating any ``n_chars``."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return df.select(row.alias("row")).select("row.*")
