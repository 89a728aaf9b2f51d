"""Live chart views, and queries that replay the bronze history through each view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.feeds import CATEGORIES, VIDEOS, Feed
from trendmill.functions.aggregates import aliased_exprs, total
from trendmill.functions.casts import integer
from trendmill.functions.times import time_bucket_start
from trendmill.operators.merge import compute_upserts
from trendmill.operators.ranking import SortKey, first_per_key
from trendmill.operators.salted import lookup_join
from trendmill.operators.sightings import OBSERVATION_ORDER
from trendmill.sources.tables import read_table
from trendmill.storage import specs
from trendmill.storage.commits import staged
from trendmill.storage.keyed import KeyedTable
from trendmill.storage.specs import TIME, TableSpec, daily_table_spec, nullable_columns
from trendmill.storage.warehouse import Warehouse
from trendmill.streaming.replay import replay_bronze
from trendmill.streaming.views import LiveView, refresh_days, refresh_keys

WINDOW_HOURS = 6
# Ingestion runs every six hours, so this gap lets a session span one missed run.
SESSION_GAP_HOURS = 13


class RegionWindows(LiveView):
    """Chart activity per region and six-hour window."""

    inputs = {VIDEOS: ("channel_id", "song_view_count")}
    spec = daily_table_spec(
        "gold",
        "region_windows",
        "Chart activity per region and six-hour window",
        nullable_columns(
            region="string",
            window_start=TIME,
            sightings="bigint",
            videos="bigint",
            channels="bigint",
            max_views="bigint",
        ),
    )

    def absorb(self, entries_by_feed: Mapping[Feed, DataFrame]) -> None:
        refresh_days(self.result, self.store(entries_by_feed), self._windows)

    @staticmethod
    def _windows(observations_df: DataFrame) -> DataFrame:
        window_exprs = aliased_exprs(
            window_start=time_bucket_start("seen_at", WINDOW_HOURS)
        )
        return observations_df.groupBy("day", "region", *window_exprs).agg(
            *aliased_exprs(
                sightings="count(*)",
                videos="count(DISTINCT song_id)",
                channels="count(DISTINCT channel_id)",
                max_views="max(song_view_count)",
            )
        )


class VideoLifetimes(LiveView):
    """Lifetime chart statistics per video.

    Statistics are rolled up from daily per-video aggregates, so a batch only reads observations
    for the days it affects.
    """

    inputs = {VIDEOS: ("song_view_count",)}
    spec = TableSpec(
        "gold",
        "video_lifetimes",
        "When and where each video was on a chart, and its peak",
        nullable_columns(
            song_id="string",
            first_seen=TIME,
            last_seen=TIME,
            first_region="string",
            regions="bigint",
            days="bigint",
            best_position="int",
            best_position_at=TIME,
            peak_views="bigint",
        ),
        key=("song_id",),
    )
    state_spec = daily_table_spec(
        "state",
        "video_lifetimes_days",
        "Each video's chart record of one day",
        nullable_columns(
            song_id="string",
            debut=f"struct<seen_at: {TIME}, region: string>",
            best=f"struct<position: int, seen_at: {TIME}>",
            last_seen=TIME,
            regions="array<string>",
            peak_views="bigint",
        ),
    )

    def absorb(self, entries_by_feed: Mapping[Feed, DataFrame]) -> None:
        state_table = self.warehouse.table(self.state_spec)
        refresh_days(state_table, self.store(entries_by_feed), self._days)
        refresh_keys(self.result, state_table, self._lifetimes)

    @staticmethod
    def _days(observations_df: DataFrame) -> DataFrame:
        return observations_df.groupBy("song_id", "day").agg(
            *aliased_exprs(
                debut="min(struct(seen_at, region))",
                best="min(struct(position, seen_at))",
                last_seen="max(seen_at)",
                regions="collect_set(region)",
                peak_views="max(song_view_count)",
            )
        )

    @staticmethod
    def _lifetimes(daily_stats_df: DataFrame) -> DataFrame:
        return daily_stats_df.groupBy("song_id").agg(
            *aliased_exprs(
                first_seen="min(debut).seen_at",
                last_seen="max(last_seen)",
                first_region="min(debut).region",
                regions="array_size(array_distinct(flatten(collect_set(regions))))",
                days="count(*)",
                best_position="min(best).position",
                best_position_at="min(best).seen_at",
                peak_views="max(peak_views)",
            )
        )


class TrendingSessions(LiveView):
    """Sessions of continuous chart presence per video and region.

    A 12-hour bucket is too short to contain a session gap, so observations are pre-aggregated per
    bucket. Sessionization then reads at most two rows per video, region and day, regardless of how
    often the video was observed.
    """

    inputs = {VIDEOS: ()}
    spec = TableSpec(
        "gold",
        "trending_spells",
        "Unbroken spells of a video on a region's chart; an upsert replaces all spells of the pair",
        nullable_columns(
            region="string",
            song_id="string",
            spell_start=TIME,
            spell_end=TIME,
            sightings="bigint",
            best_position="int",
        ),
        key=("region", "song_id"),
    )
    state_spec = daily_table_spec(
        "state",
        "trending_spells_stretches",
        "A video's sightings in a region within half a day",
        (*spec.columns, *nullable_columns(half_day=TIME)),
    )

    def absorb(self, entries_by_feed: Mapping[Feed, DataFrame]) -> None:
        state_table = self.warehouse.table(self.state_spec)
        refresh_days(state_table, self.store(entries_by_feed), self._stretches)
        refresh_keys(self.result, state_table, self._spells)

    @staticmethod
    def _stretches(observations_df: DataFrame) -> DataFrame:
        bucket_exprs = aliased_exprs(half_day=time_bucket_start("seen_at", 12))
        return observations_df.groupBy("day", "region", "song_id", *bucket_exprs).agg(
            *aliased_exprs(
                spell_start="min(seen_at)",
                spell_end="max(seen_at)",
                sightings="count(*)",
                best_position="min(position)",
            )
        )

    @staticmethod
    def _spells(buckets_df: DataFrame) -> DataFrame:
        over_clause = "OVER (PARTITION BY region, song_id ORDER BY half_day)"
        gap_expr = f"spell_start - lag(spell_end) {over_clause}"
        return (
            buckets_df.selectExpr(
                "*", f"{gap_expr} > INTERVAL {SESSION_GAP_HOURS} HOURS AS after_break"
            )
            .selectExpr("*", f"count_if(after_break) {over_clause} AS spell")
            .groupBy("region", "song_id", "spell")
            .agg(
                *aliased_exprs(
                    spell_start="min(spell_start)",
                    spell_end="max(spell_end)",
                    sightings="sum(sightings)",
                    best_position="min(best_position)",
                )
            )
        )


class CategoryJoin(LiveView):
    """Chart entries enriched with the category title fetched in the same run and region.

    An entry whose category list has not arrived is written immediately as unmatched, then
    rewritten if the list arrives late.
    """

    inputs = {VIDEOS: ("category_id",), CATEGORIES: ("category_title",)}
    spec = daily_table_spec(
        "gold",
        "categorised_sightings",
        "Chart entries with the category title of their own run and region",
        nullable_columns(
            region="string",
            seen_at=TIME,
            song_id="string",
            position="int",
            category_id="bigint",
            matched="boolean",
            category_title="string",
        ),
    )

    def absorb(self, entries_by_feed: Mapping[Feed, DataFrame]) -> None:
        refresh_days(self.result, self.store(entries_by_feed), self._joined)

    @staticmethod
    def _joined(videos_df: DataFrame, categories_df: DataFrame) -> DataFrame:
        join_keys = ["region", "seen_at", "category_id"]
        titles_df = categories_df.selectExpr(
            *join_keys, "category_title", "true AS matched"
        )
        typed_videos_df = videos_df.withColumn(
            "category_id", F.expr(integer("category_id"))
        )
        # Both sides of this join are shuffled, so AQE can split skewed category partitions.
        return typed_videos_df.join(titles_df, join_keys, "left").fillna(
            False, "matched"
        )


class ChannelTotals(LiveView):
    """Totals per channel over the current state of each video.

    Each state update records the previous channel ID, so a video that moves to another channel is
    also removed from its old channel's totals.
    """

    inputs = {
        VIDEOS: (
            "channel_id",
            "song_view_count",
            "song_like_count",
            "song_comment_count",
        )
    }
    spec = TableSpec(
        "gold",
        "channel_totals",
        "Totals over each channel's videos; a channel that lost them all stays with 0 videos",
        nullable_columns(
            channel_id="string",
            videos="bigint",
            total_views="bigint",
            total_likes="bigint",
            total_comments="bigint",
            last_seen=TIME,
        ),
        key=("channel_id",),
        null_keys_match=True,
    )
    state_spec = TableSpec(
        "state",
        "channel_totals_videos",
        "The latest sighting of each video",
        nullable_columns(
            song_id="string",
            seen_at=TIME,
            region="string",
            position="int",
            search_etag="string",
            channel_id="string",
            old_channel_id="string",
            song_view_count="bigint",
            song_like_count="bigint",
            song_comment_count="bigint",
        ),
        key=("song_id",),
    )
    current_first = (
        SortKey("seen_at", descending=True),
        SortKey("region"),
        *OBSERVATION_ORDER,
    )

    def read(self) -> DataFrame:
        return super().read().where("videos > 0")

    def absorb(self, entries_by_feed: Mapping[Feed, DataFrame]) -> None:
        state_table = self.warehouse.table(self.state_spec)
        key = self.state_spec.key
        latest_df = first_per_key(entries_by_feed[VIDEOS], key, self.current_first)
        with staged(state_table.staging, latest_df) as staged_dir:
            staged_df = state_table.spark.read.schema(latest_df.schema).parquet(
                staged_dir.path
            )
            state_table.upsert(
                compute_upserts(
                    staged_df,
                    state_table.read(),
                    key,
                    self.current_first,
                    ["channel_id"],
                )
            )
        self._refresh_totals(state_table)

    def _refresh_totals(self, state_table: KeyedTable) -> None:
        pending_commits = self.result.unseen_commits(state_table)
        affected_channels_df = (
            state_table.written(pending_commits)
            .selectExpr("explode(array(channel_id, old_channel_id)) AS channel_id")
            .distinct()
        )
        videos_df = lookup_join(
            state_table.read(), affected_channels_df, ["channel_id"], "song_id", "semi"
        )
        totals_df = (
            videos_df.unionByName(affected_channels_df, allowMissingColumns=True)
            .groupBy("channel_id")
            .agg(
                *aliased_exprs(
                    videos="count(song_id)",
                    total_views=total("song_view_count"),
                    total_likes=total("song_like_count"),
                    total_comments=total("song_comment_count"),
                    last_seen="max(seen_at)",
                )
            )
        )
        self.result.upsert(totals_df, {state_table.spec.name: pending_commits[-1]})


LIVE_VIEWS = (
    RegionWindows,
    VideoLifetimes,
    TrendingSessions,
    CategoryJoin,
    ChannelTotals,
)


def stream_region_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full bronze history through `RegionWindows` and return the result."""
    return _replay_view(spark, tables_dir, RegionWindows)


def stream_video_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full bronze history through `VideoLifetimes` and return the result."""
    return _replay_view(spark, tables_dir, VideoLifetimes)


def stream_trending_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full bronze history through `TrendingSessions` and return the result."""
    return _replay_view(spark, tables_dir, TrendingSessions)


def stream_category_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full bronze history of both feeds through `CategoryJoin` and return the result."""
    return _replay_view(spark, tables_dir, CategoryJoin)


def stream_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full bronze history through `ChannelTotals` and return the result."""
    return _replay_view(spark, tables_dir, ChannelTotals)


def _replay_view(
    spark: SparkSession, tables_dir: str, view_cls: type[LiveView]
) -> DataFrame:
    view = view_cls(Warehouse.sandbox(spark))
    history = {
        feed: read_table(spark, tables_dir, specs.bronze(feed).name)
        for feed in view.inputs
    }
    # Simulate late-arriving data by delaying every other creation day, about half of the history.
    replay_bronze(view, history, "pmod(coalesce(unix_date(created_day), 0), 2)")
    return view.read()
