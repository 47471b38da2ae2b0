"""Queries that run each corpus operator, with production settings, on a table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from footfall.llm import licenses, maxent, packing, pii, quality, simhash, substrings
from footfall.llm.html_text import extract_visible_text
from footfall.llm.mtree import MTreeIndex, quantise
from footfall.llm.piece_encoding import PieceCodec
from footfall.sinks.files import Location

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table.

    A small table with fewer files than cores is repartitioned to avoid leaving most cores idle.
    """
    table_dir = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(table_dir.path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and 1 < (size_mb := table_dir.size() >> 20) < 32 * n_cores
    ):
        return df.repartition(min(size_mb, n_cores))
    return df


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def dropout_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids with 10% BPE dropout and check the round trip."""
    codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", codec.encode("text", key="doc_id").alias("ids")
    )
    is_lossless = codec.decode("ids").eqNullSafe(col("text")).alias("lossless")
    return encoded.select(
        "doc_id", "ids", array_size("ids").alias("n_pieces"), is_lossless
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license notices in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = maxent.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a hash of what remains."""
    deduped = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    normalised_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(normalised_text, 256).alias("kept_sha256"),
        size("removed").alias("n_intervals"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
                  unnest(range(len(words))) AS place FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed),
judged AS (SELECT * EXCLUDE (passage), place + 50 <= n_words
                  AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages),
marked AS (SELECT *, bool_or(repeats IS TRUE) OVER (PARTITION BY row_no ORDER BY place
                                                    ROWS 49 PRECEDING) AS gone FROM judged),
opened AS (SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens
           FROM marked)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       (count(*) FILTER (opens))::INT AS n_intervals
FROM texts LEFT JOIN opened USING (row_no) GROUP BY row_no, texts.doc_id
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    embeddings = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return MTreeIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
           list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
           AS "rank", vec_id, score
FROM scored QUALIFY "rank" <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_visible_text("html").alias("text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return quality.assess_quality(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core kinds."""
    detections = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_personal_data(col("text")).alias("found")
    )
    core_kinds = [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.decompose_documents(
        documents, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_batches(digests).select(
        *digests.columns, "sequence_id", "offset", "bucket", "batch"
    )
