"""Tests that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.made_up import START, make_bronze_row, make_video, write_tables
from trendmill.models import category
from trendmill.models.category import predict_category
from trendmill.models.forecast import forecast_views
from trendmill.models.segments import FEATURE_COLUMNS, cluster_channels
from trendmill.models.survival import predict_chart_survival

OLD = datetime(2025, 1, 1)


def test_category_model_beats_majority_class_baseline(spark, sample_tables):
    rows = (
        predict_category(spark, sample_tables)
        .where("actual_category IS NOT NULL")
        .collect()
    )
    correct_count = sum(row.predicted_category == row.actual_category for row in rows)
    majority_class_count = max(Counter(row.actual_category for row in rows).values())
    assert correct_count >= majority_class_count + 0.2 * len(rows)


def test_category_model_uses_full_multilingual_text_without_label_leakage(
    spark, tmp_path
):
    training_examples = [("guitar", "1"), ("drums", "01"), ("料理の動画", "2")]
    videos = [
        {"song_id": title, "title": title, "category_id": label, "ingestion_time": OLD}
        for title, label in training_examples
    ] + [
        {
            "song_id": "at the end",
            "song_desc": "x " * 3000 + "簡単料理",
            "category_id": "1",
        },
        {"song_id": "tagged", "song_tags": '["Guitar"]', "category_id": "2"},
        {"song_id": "no text", "category_id": "x", "ingestion_time": OLD},
        {"song_id": None, "title": "guitar"},
    ]
    tables = write_tables(tmp_path, silver_videos=videos)
    rows = predict_category(spark, tables, train_before=datetime(2025, 2, 1)).collect()
    assert_same_rows(
        rows, [("at the end", 1, 2), ("no text", None, 1), ("tagged", 2, 1)]
    )


def test_votes_are_summed_within_video_partitions_that_scale_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(category, "WORDS_PER_TASK", 2, raising=False)
    num_videos = spark.sparkContext.defaultParallelism + 20
    videos_df = spark.range(num_videos).selectExpr(
        "id AS song_id", "id % 3 AS label", "array('the', string(id % 3)) AS words"
    )
    predictions_df = category.classify(videos_df, videos_df.drop("label"))
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    aggregation_plan, shuffle_plan = plan[plan.index("functions=[sum(vote") :].split(
        "Exchange ", 1
    )
    assert "Generate inline" in aggregation_plan
    assert re.match(rf"hashpartitioning\(song_id#\w+, {num_videos + 1}\)", shuffle_plan)
    assert_same_rows(
        predictions_df.select("song_id", "predicted").collect(),
        [(n, n % 3) for n in range(num_videos)],
    )


def test_survival_model_meets_auc_threshold(spark, sample_tables):
    rows = predict_chart_survival(spark, sample_tables).collect()
    positive_scores, negative_scores = (
        [r.probability for r in rows if r.stayed is label] for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2 >= 0.75


def test_forecast_beats_persistence_baseline(spark, sample_tables):
    forecasts_pdf = (
        forecast_views(spark, sample_tables)
        .where("actual_views IS NOT NULL")
        .toPandas()
    )
    errors = {
        column: np.abs(
            np.log1p(forecasts_pdf[column]) - np.log1p(forecasts_pdf.actual_views)
        ).mean()
        for column in ("predicted_views", "views")
    }
    assert errors["predicted_views"] <= 0.6 * errors["views"]


@pytest.mark.parametrize(
    ("model", "column"),
    [(predict_chart_survival, "probability"), (forecast_views, "predicted_views")],
)
def test_held_out_last_day_does_not_leak_into_predictions(
    spark, tmp_path, model, column
):
    def make_chart(day: int, id_offset: int, views: int) -> dict:
        items = [
            make_video(f"v{n}", views + n) for n in range(id_offset + 11, id_offset, -1)
        ]
        return make_bronze_row(items, START + timedelta(days=day))

    def get_predictions(name: str, last_chart: dict) -> dict:
        earlier_charts = [make_chart(day, 3 * day, 100 * 2**day) for day in range(4)]
        tables = write_tables(
            tmp_path / name, bronze_videos=[*earlier_charts, last_chart]
        )
        return dict(model(spark, tables).select("song_id", column).collect())

    baseline = get_predictions("usual", make_chart(4, 12, 1600))
    assert len(baseline) == 11
    assert baseline == pytest.approx(
        get_predictions("upset", make_chart(4, 2, 0)), abs=1e-6
    )


def test_clusters_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, sample_tables
):
    channels_pdf = cluster_channels(spark, sample_tables).toPandas()
    points = channels_pdf[list(FEATURE_COLUMNS)].to_numpy()
    centroids = channels_pdf.groupby("segment")[list(FEATURE_COLUMNS)].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), channels_pdf.segment]
    assert len(centroids) == 5
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


def test_identical_channels_share_a_cluster_and_invalid_counts_are_ignored(
    spark, tmp_path
):
    def make_row(channel_id, count):
        return {
            "channel_id": channel_id,
            **dict.fromkeys(FEATURE_COLUMNS.values(), count),
        }

    videos = [
        make_row("a", 9),
        make_row("b", 9),
        make_row("b", -1),
        make_row("c", None),
        make_row(None, 9),
    ]
    first, second = cluster_channels(
        spark, write_tables(tmp_path, silver_videos=videos)
    ).collect()
    assert first[1:] == second[1:] and first.log_views == pytest.approx(math.log(10))


@pytest.mark.parametrize(
    ("model", "valid"),
    [
        (predict_category, "predicted_category IN (3, 5, 7, -1, 99)"),
        (predict_chart_survival, "probability BETWEEN 0 AND 1"),
        (forecast_views, "predicted_views BETWEEN 0 AND 1e300"),
        (cluster_channels, "segment BETWEEN 0 AND 4"),
    ],
)
def test_edge_case_rows_get_valid_predictions(
    spark, awkward_tables, empty_tables, model, valid
):
    assert {
        row[0] for row in model(spark, awkward_tables).selectExpr(valid).collect()
    } == {True}
    assert model(spark, empty_tables).isEmpty()
