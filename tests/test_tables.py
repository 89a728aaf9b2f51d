"""Tests for warehouse tables: definitions, atomic writes, upserts and maintenance."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.made_up import START, make_bronze_row, append_rows, write_tables
from trendmill.feeds import VIDEOS
from trendmill.plans.inventory import existing_tables
from trendmill.runtime import run_in_parallel
from trendmill.storage import keyed, specs
from trendmill.storage.catalog import database_name
from trendmill.storage.commits import ConcurrentWriteError, staged
from trendmill.storage.specs import TableSpec, nullable_columns
from trendmill.storage.warehouse import Warehouse, discover_tables

PAIRS_SPEC = TableSpec(
    "gold", "pairs", "", nullable_columns(k="string", v="bigint"), key=("k",)
)
EVENTS_SPEC = TableSpec("gold", "events", "", PAIRS_SPEC.columns)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), PAIRS_SPEC.ddl())


def read_from_catalog(table) -> list:
    table.entry.refresh()
    return table.spark.table(table.entry.name).collect()


def test_repeated_setup_preserves_rows_and_catalog_comments(spark, warehouse):
    warehouse.ensure()
    append_rows(warehouse.bronze(VIDEOS), make_bronze_row([]))
    reopened = warehouse.reopened()
    reopened.ensure()
    assert {table.spec for table in existing_tables(reopened)} == set(specs.CORE_TABLES)
    assert (
        read_from_catalog(reopened.bronze(VIDEOS))
        == reopened.bronze(VIDEOS).read().collect()
        != []
    )

    def list_tables(layer: str) -> list:
        database = spark.catalog.getDatabase(database_name(warehouse.root, layer))
        assert database.description
        return [
            table
            for table in spark.catalog.listTables(database.name)
            if not table.isTemporary
        ]

    assert [len(list_tables(layer)) for layer in ("bronze", "silver", "gold")] == [
        4,
        3,
        0,
    ]
    for table in list_tables("silver"):
        columns = spark.catalog.listColumns(f"{table.database}.{table.name}")
        assert [column.name for column in columns] == specs.SPECS_BY_NAME[
            table.name
        ].names()
        assert table.description and all(column.description for column in columns)


def test_omitted_columns_get_defaults_and_auto_increment_ids(spark, tmp_path):
    ledger = Warehouse(spark, str(tmp_path), clock=lambda: START).table(
        specs.SYNC_LEDGER
    )
    minimal_df = spark.sql(
        "SELECT 't' AS table_name, TIMESTAMP_NTZ'2025-03-01' AS current_sync_time"
    )
    ledger.append(minimal_df.selectExpr("*", "41 AS id"))
    ledger.append(minimal_df)
    ledger.put([{"table_name": "last", "current_sync_time": START}])
    explicit_row, default_row, last_row = ledger.read().orderBy("id").collect()
    assert (explicit_row.id, default_row.id, last_row.id, last_row.table_name) == (
        41,
        42,
        43,
        "last",
    )
    assert (default_row.records_synced, default_row.status) == (0, "SUCCESS")
    assert default_row.created_at == default_row.updated_at == START


def test_rejected_append_commits_nothing(warehouse):
    bronze = warehouse.bronze(VIDEOS)
    with pytest.raises(PySparkException, match="region must not be null"):
        append_rows(bronze, make_bronze_row([]), make_bronze_row([], region=None))
    with pytest.raises(ValueError, match="no column note"):
        bronze.append(bronze.read().selectExpr("*", "'x' AS note"))
    assert bronze.head().number == 0 and bronze.read().isEmpty()


def test_retried_task_writes_and_counts_rows_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    numbers_df = spark.range(50_000, numPartitions=2).selectExpr("id AS v")
    table = warehouse.table(EVENTS_SPEC)
    assert (
        table.append(numbers_df.mapInArrow(fail_first_attempt, "v bigint")).rows
        == 50_000
    )
    assert (
        tuple(table.read().selectExpr("count(*)", "count(DISTINCT v)").first())
        == (50_000,) * 2
    )


def test_bronze_is_partitioned_by_created_day(warehouse):
    bronze = warehouse.bronze(VIDEOS)
    append_rows(bronze, make_bronze_row([]), make_bronze_row([], created_at=None))
    assert (
        sum("/created_day=2025-03-01/" in file for file in bronze.read().inputFiles())
        == 1
    )
    assert_same_rows(bronze.read().select("created_at").collect(), [(START,), (None,)])


def test_snapshots_stay_isolated_within_one_query(warehouse, rows):
    table = warehouse.table(EVENTS_SPEC)
    count_dfs = []
    for _ in range(2):
        table.append(rows(("a", 1)))
        count_dfs.append(table.read().selectExpr("count(*)"))
    assert_same_rows(count_dfs[0].union(count_dfs[1]).collect(), [(1,), (2,)])


def test_daily_table_overwrites_only_partitions_present_in_input(warehouse, rows):
    table = warehouse.table(
        specs.daily_table_spec("gold", "days", "", PAIRS_SPEC.columns)
    )
    assert table.read().isEmpty()
    for pairs in ([("2025-03-01", 1), ("2025-03-02", 1)], [("2025-03-02", 2)] * 2, []):
        table.replace_days(rows(*pairs).selectExpr("*", "k AS day"), {}, table.head())
    assert_same_rows(
        table.read().collect(), [("2025-03-01", 1), *[("2025-03-02", 2)] * 2]
    )
    assert table.superseded() == [f"{table.folder.path}/commit=1/day=2025-03-02"]
    warehouse.ensure([table.spec])
    assert_same_rows(read_from_catalog(table), table.read().collect())


def test_compaction_preserves_upserts(warehouse, rows):
    warehouse.ensure([PAIRS_SPEC])
    table = warehouse.table(PAIRS_SPEC)
    table.upsert(rows(("a", 0), ("kept", 0)))
    for value in range(1, 5):
        table.upsert(rows(("a", value), (None, value)))
    expected = [("a", 4), ("kept", 0), *((None, value) for value in range(1, 5))]
    assert_same_rows(read_from_catalog(table), expected)
    assert_same_rows(table.read().collect(), expected)
    assert table.count_known(rows(("a", 9), ("new", 9), (None, 9))) == 1

    commit_number = table.compact().number
    compacted_df = warehouse.reopened().table(PAIRS_SPEC).read()
    assert_same_rows(compacted_df.collect(), expected)
    assert all(
        f"/commit={commit_number}/" in file for file in compacted_df.inputFiles()
    )
    assert table.compact().number == commit_number
    assert [Path(path).name for path in table.superseded()] == [
        f"commit={n}" for n in range(1, 6)
    ]
    assert_same_rows(read_from_catalog(table), expected)


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        ("upsert", [("a", 2), ("b", 1), (None, 1), (None, 2)]),
        ("replace", [("a", 2), (None, 2)]),
    ],
)
def test_compaction_preserves_concurrent_write(warehouse, rows, write, expected):
    warehouse.ensure([PAIRS_SPEC])
    table = warehouse.table(PAIRS_SPEC)
    table.upsert(rows(("a", 0)))
    table.upsert(rows(("b", 1), (None, 1)))

    def stage_after_concurrent_write(*args):
        getattr(warehouse.reopened().table(PAIRS_SPEC), write)(
            rows(("a", 2), (None, 2))
        )
        return staged(*args)

    with patch.object(keyed, "staged", stage_after_concurrent_write):
        table.compact()
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(read_from_catalog(table), expected)
    assert [Path(path).name for path in table.superseded()] == ["commit=1", "commit=2"]


def test_stale_writer_finds_latest_commit_after_superseded_dirs_are_deleted(
    warehouse, rows
):
    stale_writer = warehouse.table(PAIRS_SPEC)
    active_writer = warehouse.reopened().table(PAIRS_SPEC)
    stale_writer.upsert(rows(("a", 1)))
    active_writer.upsert(rows(("b", 2)))
    active_writer.compact()
    for path in active_writer.superseded():
        shutil.rmtree(path.removeprefix("file:"))
    stale_writer.upsert(rows(("c", 3)))
    assert_same_rows(active_writer.read().collect(), [("a", 1), ("b", 2), ("c", 3)])


@pytest.mark.parametrize(
    "local", [True, False], ids=["local disk", "other file system"]
)
def test_conflicting_write_raises_and_commits_nothing(spark, tmp_path, rows, local):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, str(tmp_path) if local else "viewfs://test/data")
    table = warehouse.table(PAIRS_SPEC)
    stale_head = table.head()
    warehouse.reopened().table(PAIRS_SPEC).upsert(rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows(("a", 2)), after=stale_head)
    assert_same_rows(table.read().collect(), [("a", 1)])
    assert table.staging.names() == []


def test_concurrent_ledger_writes_lose_no_records(spark, warehouse):
    def write_records(job_id: int) -> None:
        ledger = warehouse.reopened().table(specs.SYNC_LEDGER)
        for step in range(3):
            ledger.put([{"table_name": f"{job_id}.{step}", "current_sync_time": START}])

    run_in_parallel(spark, write_records, range(4))
    records = warehouse.table(specs.SYNC_LEDGER).read().collect()
    assert sorted(row.id for row in records) == list(range(1, 13))
    assert len({row.table_name for row in records}) == 12


def test_partitions_are_appended_in_lexicographic_order_nulls_first(warehouse, rows):
    table = warehouse.table(EVENTS_SPEC)
    keys = [None, "", "a", "a/b", "é"]
    commits = table.append_in_turn(rows(*((key, 0) for key in reversed(keys))), "k")
    assert [table.written([commit.number]).first().k for commit in commits] == keys
    assert table.staging.names() == []


def test_base_tables_are_read_in_place_and_never_modified(spark, tmp_path):
    base_dir = write_tables(
        tmp_path / "old", silver_videos=[{"song_id": "a"}, {"song_id": "b"}]
    )
    original_bytes = (tmp_path / "old" / "silver_videos.parquet").read_bytes()
    root = str(tmp_path / "new")
    Warehouse(spark, root, discover_tables(spark, base_dir)).ensure()

    silver = Warehouse(spark, root).silver(VIDEOS)
    silver.upsert(spark.sql("SELECT 'a' AS song_id, 'new' AS title"))
    assert_same_rows(read_from_catalog(silver), silver.read().collect())
    silver.compact()
    assert dict(silver.read().select("song_id", "title").collect()) == {
        "a": "new",
        "b": None,
    }
    assert (tmp_path / "old" / "silver_videos.parquet").read_bytes() == original_bytes
    with pytest.raises(ValueError, match="other base tables"):
        Warehouse(spark, root, {"silver_videos": "elsewhere"})
