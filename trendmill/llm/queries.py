"""Corpus operators with their production settings, run on a directory of ``NAME.parquet`` files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.decontamination import find_leaks
from trendmill.llm.embedding_dedup import cluster_embeddings
from trendmill.llm.groups import stored
from trendmill.llm.html_text import extract_main_text, train_labeller
from trendmill.llm.jaccard_join import jaccard_join
from trendmill.llm.language import identify_language, train_profiles
from trendmill.llm.licenses import scan_licenses
from trendmill.llm.line_templates import drop_recurring_lines
from trendmill.llm.mixing import plan_mix, round_robin_weights, word_count
from trendmill.llm.passages import remove_repeated_passages
from trendmill.llm.quality import score_quality, train_quality

# DuckDB SQL equivalent of `shingle_components`. Compares every pair of texts that share a shingle.
SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS word
    FROM documents
), starts AS (
    SELECT doc_id, word, unnest(range(1, greatest(len(word) - 2, 1) + 1)) AS start
    FROM words WHERE len(word) > 0
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(word[start:start + 2], ' ') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""


def read(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{table_name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents held out from training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def with_languages(docs: DataFrame) -> DataFrame:
    """Identify each document's language, using profiles built from the training split."""
    return identify_language(docs, train_profiles(docs.where(~held_out())))


def plan_training_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mix with a 150% word budget, source weights of 5, 2 and 1, and at most two epochs."""
    return plan_mix(
        docs, round_robin_weights((5, 2, 1)), budget=1.5, max_epochs=2, size=size
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = read(spark, tables, "documents")
    model = train_quality(docs, read(spark, tables, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its source's target."""
    sizes = read(spark, tables, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    return plan_training_mix(stored(sizes, "sizes"), F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def texts_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in at least five distinct texts."""
    return drop_recurring_lines(read(spark, tables, "documents")).selectExpr(
        "doc_id", "n_lines", "size(dropped_lines) AS n_dropped", "text"
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language and its match score."""
    docs = read(spark, tables, "documents")
    return with_languages(docs).select("doc_id", held_out(), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the leaked items."""
    leaks = find_leaks(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )
    return leaks.select("doc_id", "contaminated", "coverage", "leaks")


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's edges and connected component at a cosine threshold of 0.9."""
    return cluster_embeddings(read(spark, tables, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read(spark, tables, "pages")
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def shingle_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    joined = jaccard_join(
        read(spark, tables, "documents"), shingle_words=3, threshold=0.9
    )
    return joined.documents.select("doc_id", "n_shingles", "component_id", "kept")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    return remove_repeated_passages(read(spark, tables, "documents")).selectExpr(
        "doc_id",
        "is_source OR removed_words > 0 AS shares_passage",
        "removed_words",
        "spans",
        "text",
    )


def license_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licences in each document, by name or by notice text."""
    return scan_licenses(
        read(spark, tables, "documents").select("doc_id", "text")
    ).drop("text")
