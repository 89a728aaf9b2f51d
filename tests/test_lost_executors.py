"""Tests that operators routing rows by task or split give the same result on recomputation."""

import pytest

from tests.stops import assert_recovers_from_shuffle_loss
from trendmill.feeds import VIDEOS
from trendmill.monitoring.ledger import sync_outages
from trendmill.monitoring.merges import process_log_health
from trendmill.operators import ordered
from trendmill.operators.merge import deduplicate_valid_items
from trendmill.operators.screen import to_silver_rows, validate_items
from trendmill.runtime import materialize
from trendmill.sources.tables import read_table


def merged_batch(spark, tables):
    landing_df = read_table(spark, tables, "landing_videos").repartition(4)
    return to_silver_rows(
        deduplicate_valid_items(validate_items(landing_df, VIDEOS), ["song_id"]), VIDEOS
    )


@pytest.mark.parametrize(
    ("query", "behind_broadcast"),
    [(merged_batch, 0), (sync_outages, 2), (process_log_health, 2)],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, awkward_tables, as_on_a_cluster, monkeypatch, query, behind_broadcast
):
    def check_recovery_and_materialize(df, label):
        assert_recovers_from_shuffle_loss(df)
        return materialize(df, label)

    monkeypatch.setattr(ordered, "materialize", check_recovery_and_materialize)
    assert_recovers_from_shuffle_loss(query(spark, awkward_tables), behind_broadcast)
