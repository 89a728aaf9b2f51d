"""Predict a video's category from its text with naive Bayes.

The model is a table with one row per word, holding that word's weight for each category. It is
trained with an aggregation and applied with a join, so it scales to any vocabulary size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.casts import integer
from trendmill.functions.times import timestamp_literal
from trendmill.operators.salted import lookup_join
from trendmill.runtime import materialize, spread
from trendmill.sources.tables import read_table

SMOOTHING = 0.3
# Approximate number of words scored per task, regardless of the number of videos.
WORDS_PER_TASK = 250_000
# Scripts written without spaces between words are tokenized into character bigrams.
UNSPACED_SCRIPTS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
WORD_PATTERN = r"([\p{L}\p{M}\p{N}]+)"
PAIR_PATTERN = f"(?=({UNSPACED_SCRIPTS}{{2}}))"


def with_words(videos: DataFrame) -> DataFrame:
    """Add a ``words`` column with the distinct tokens of the full title, tags and description."""
    text_expr = "lower(concat_ws(' ', title, song_tags, song_desc))"
    words_expr = (
        f"array_union(regexp_extract_all({text_expr}, r'{WORD_PATTERN}'),"
        f" regexp_extract_all({text_expr}, r'{PAIR_PATTERN}'))"
    )
    return videos.selectExpr("*", f"{words_expr} AS words")


def classify(train_df: DataFrame, videos: DataFrame) -> DataFrame:
    """Train on ``(label, words)`` rows and add ``predicted`` to the ``(song_id, words)`` rows.

    Videos with only out-of-vocabulary words fall back to the most common label.
    """
    word_counts = materialize(
        train_df.selectExpr("label", "explode(words) AS word")
        .groupBy("word", "label")
        .agg(*aliased_exprs(uses="count(*)")),
        "word-counts",
    )
    label_stats = train_df.groupBy("label").agg(
        *aliased_exprs(examples="count(*)", all_uses="sum(array_size(words))")
    )
    vocabulary = word_counts.select("word").distinct()
    # Null-label rows count a video's in-vocabulary words, each of which lowers every label's score.
    weights = word_counts.selectExpr(
        "word", "label", f"ln(1 + uses / {SMOOTHING}D) AS vote"
    )
    model = materialize(
        weights.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word")
        .agg(*aliased_exprs(ballot="collect_list(struct(label, vote))")),
        "word-votes",
    )
    words = videos.selectExpr("song_id", "explode(words) AS word")
    parallelism = videos.sparkSession.sparkContext.defaultParallelism
    # Repartition by video before exploding to one row per label, so the sum needs no extra shuffle.
    weight_sums = (
        lookup_join(words, model, ["word"], "song_id")
        .select("song_id", "ballot")
        .repartition(max(words.count() // WORDS_PER_TASK + 1, parallelism), "song_id")
        .selectExpr("song_id", "inline(ballot)")
        .groupBy("song_id", "label")
        .agg(*aliased_exprs(votes="sum(vote)", words="count(*)"))
        .selectExpr("*", "max(words) OVER (PARTITION BY song_id) AS known_words")
    )
    score_expr = (
        f"ln(examples) + votes - known_words * ln(all_uses / {SMOOTHING}D + vocabulary)"
    )
    predictions = (
        lookup_join(weight_sums, label_stats, ["label"], "song_id")
        .withColumn("vocabulary", vocabulary.selectExpr("count(*)").scalar())
        .groupBy("song_id")
        .agg(*aliased_exprs(best=f"max(struct(round({score_expr}, 9), label)).label"))
    )
    return (
        videos.join(predictions, "song_id", "left")
        .withColumn(
            "common",
            label_stats.selectExpr("max(struct(examples, label)).label").scalar(),
        )
        .selectExpr(*videos.columns, "coalesce(best, common) AS predicted")
    )


def predict_category(
    spark: SparkSession, tables: str, train_before: datetime | None = None
) -> DataFrame:
    """Train on labelled videos ingested before ``train_before`` and predict the rest.

    The default cutoff holds out roughly the newest 25% of the videos.
    """
    silver = read_table(spark, tables, "silver_videos")
    videos = spread(silver).where("song_id IS NOT NULL")
    label_expr = integer("category_id")
    cutoff = (
        train_before
        or silver.selectExpr("approx_percentile(ingestion_time, 0.75)").first()[0]
    )
    is_before_cutoff = (
        f"ingestion_time < {timestamp_literal(cutoff)}" if cutoff else "false"
    )
    examples = materialize(
        with_words(videos).selectExpr(
            "song_id",
            "words",
            f"{label_expr} AS label",
            f"coalesce({is_before_cutoff} AND {label_expr} IS NOT NULL, false) AS trains",
        ),
        "video-words",
    )
    test_df = examples.where("NOT trains").selectExpr(
        "song_id", "words", "label AS actual_category"
    )
    return classify(examples.where("trains"), test_df).selectExpr(
        "song_id", "actual_category", "predicted AS predicted_category"
    )
