"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the other tables. Each stage's output is materialized to the
shared directory and read back.

All stages handle empty tables, texts of any length and nulls in any column. Columns outside the
document schema are dropped. Deduplication keeps the document with the smallest id, with null ids
ordered last. The first two stages treat duplicate rows identically, and the third deduplicates
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.decontamination import find_leaks
from trendmill.llm.groups import stored
from trendmill.llm.jaccard_join import drop_near_duplicates
from trendmill.llm.line_templates import drop_recurring_lines
from trendmill.llm.mixing import upsample_documents
from trendmill.llm.queries import read, plan_training_mix, with_languages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Below this score, a text is closer to no match than to a perfect match with its best language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no trained language profile, such as null or letterless texts."""
    identified_df = with_languages(docs).where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return identified_df.select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents left empty.

    The first document keeps these lines because paragraphs shared by near-duplicates also recur,
    and one document from each near-duplicate cluster must be retained.
    """
    cleaned_df = drop_recurring_lines(docs, keep_first=True)
    is_modified = F.size("dropped_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = cleaned_df.where(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle Jaccard similarity (>= 0.8), keeping the smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8).select(
        *DOCUMENT_COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    flagged_df = find_leaks(docs, read(spark, sf_dir, "benchmark"))
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, indexed by ``copy``."""
    return upsample_documents(plan_training_mix(docs)).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table. Empty input yields an empty mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
