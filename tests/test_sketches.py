"""Tests that sketch estimates are within their error bounds of exact results computed in Python."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.compare import duckdb_result
from tests.made_up import START, make_bronze_row, make_video, write_tables
from trendmill.analytics import sketches
from trendmill.statements import expand_includes

ITEMS_SQL = expand_includes(
    "SELECT region, CAST(seen_at AS DATE), song_id, channel_id, song_view_count,"
    " {{tag_list song_tags}} FROM {{video_items bronze_videos}}"
)


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables with more distinct videos, view counts and tags than the sketches can store exactly."""
    rng = random.Random(1)

    def make_random_video() -> dict:
        tags = [f"common{int(rng.paretovariate(0.5))}", f"rare{rng.random()}"]
        views = int(rng.lognormvariate(10, 3))
        return make_video(
            f"v{rng.randrange(10**5)}", views, channelId=str(views % 5000), tags=tags
        )

    rows = (
        make_bronze_row(
            [make_random_video() for _ in range(50)],
            START + timedelta(days=n % 2),
            f"R{n % 3}",
        )
        for n in range(600)
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), bronze_videos=rows)


@pytest.fixture(scope="module", params=["crowded", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def items(tables):
    return duckdb_result(ITEMS_SQL, tables)[1]


def test_distinct_counts_are_within_five_percent(spark, tables, items):
    groups = defaultdict(list)
    for region, day, song_id, channel_id, *_ in items:
        levels = {
            "region_day": (region, day),
            "region": (region, None),
            "day": (None, day),
        }
        for level, group_key in {**levels, "total": (None, None)}.items():
            groups[level, *group_key].append((song_id, channel_id))

    rows = sketches.approx_distinct_reach(spark, tables).collect()
    assert len(rows) == len(groups)
    for level, region, day, count, *estimates in rows:
        group_rows = groups[level, region, day]
        assert count == len(group_rows)
        for estimate, values in zip(
            estimates, zip(*group_rows, strict=True), strict=True
        ):
            exact = len(set(values) - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables, items):
    groups = defaultdict(list)
    for region, *_, views, _tags in items:
        if views is not None:
            groups[region].append(views)
            groups[None].append(views)

    rows = sketches.approx_view_quantiles(spark, tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.region]
        count = len(values)
        assert (row.value_count, row.min_views, row.max_views) == (
            count,
            min(values),
            max(values),
        )
        for name, fraction in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (fraction + 0.005) * count + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (fraction - 0.005) * count - 1
            )


def test_frequent_tags_include_all_heavy_hitters_and_exclude_rare_tags(
    spark, tables, items
):
    tag_counts = Counter(tag for *_, tags in items for tag in tags or ())
    total = tag_counts.total()
    rows = sketches.approx_frequent_tags(spark, tables).collect()
    assert {row.tag for row in rows} >= {
        tag for tag in tag_counts if tag_counts[tag] >= 0.002 * total
    }
    for tag, estimate, total_uses in rows:
        assert total_uses == total
        assert abs(estimate - tag_counts[tag]) <= 0.001 * total <= tag_counts[tag]
