"""Fault injection helpers that kill a job at a chosen write or drop its shuffle outputs."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows
from trendmill.storage.tables import Table


class SimulatedKill(BaseException):
    """Simulate a process kill, bypassing the exception handlers that log ordinary failures."""


@contextmanager
def killed_before(table_name: str, nth_write: int = 1):
    """Abort the block with ``SimulatedKill`` just before its nth publish to the named table."""
    original_publish, writes = Table.publish, []

    def publish_or_raise(table, *args):
        if table.spec.name == table_name:
            writes.append(table_name)
            if len(writes) >= nth_write:
                raise SimulatedKill
        return original_publish(table, *args)

    with patch.object(Table, "publish", publish_or_raise), pytest.raises(SimulatedKill):
        yield


def assert_recovers_from_shuffle_loss(df, num_broadcast_shuffles: int = 0) -> None:
    """Assert that ``df`` returns the same rows after losing one map output from each shuffle.

    The first ``num_broadcast_shuffles`` shuffles only feed a broadcast, which survives their
    loss, so they are not expected to be recomputed.
    """
    sc = df.sparkSession._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    first_shuffle_id = sc.newShuffleId()
    expected = df.collect()

    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    outputs_before = [
        tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids
    ]
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) < sum(outputs_before)

    assert_same_rows(df.collect(), expected)
    outputs_after = [
        tracker.getNumAvailableOutputs(shuffle_id) for shuffle_id in shuffle_ids
    ]
    assert (
        outputs_after[num_broadcast_shuffles:]
        == outputs_before[num_broadcast_shuffles:]
        != []
    )
