"""Helpers for building small test corpora. All words and texts are synthetic."""

from random import Random

import pyarrow as pa

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ich ber ge keit tz ä ü ö pf".split(),
    "ru": "пр ст ов ен ни ко ра то ли ва ть жи".split(),
}
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = [
    *"id digest row salt lane size score tokens lines spans leaks kept count copy label".split(),
    "a.b",
    "back`tick",
]


def words(rng: Random, count: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: Random, count: int, language: str = "en") -> str:
    return " ".join(words(rng, count, language))


def replace_random_words(rng: Random, original: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"x{words(rng, 1)[0]}"
    return edited


def create_partitioned_df(
    spark, rows, schema: str = "doc_id long, text string", partitions: int = 3
):
    """Create a multi-partition DataFrame from ``rows`` without using a Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.range(0).selectExpr(
            f"inline(CAST(array() AS array<struct<{schema}>>))"
        )
    table = pa.table(
        dict(zip(column_names, map(list, zip(*rows, strict=True)), strict=True))
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def with_conflicting_columns(df):
    """Add every column in ``CONFLICTING_COLUMNS``, set to the sentinel value ``mine``."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in quoted_names))


def assert_columns_preserved(results, replaced=()) -> None:
    """Assert that each conflicting column appears once and only those in ``replaced`` changed."""
    for row in results:
        assert len(set(row.__fields__)) == len(row)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            replaced
        )


def reference_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
