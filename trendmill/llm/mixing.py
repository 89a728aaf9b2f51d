"""Resampling of sources to target mixture weights, in pure Spark SQL.

Word counts are summed per source, and a word budget is allocated by weight. A source's sampling
rate is its target divided by its size. Each document is sampled floor(rate) times, plus once more
if a hash of its key is below the fractional part of the rate. Text is not shuffled unless there are
too many sources to broadcast. Sampling is deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.llm.groups import join_lookup, stored
from trendmill.llm.kernels import passthrough_columns
from trendmill.operators.ordered import with_window_columns
from trendmill.operators.ranking import SortKey
from trendmill.operators.salted import lookup_join
from trendmill.runtime import UsageError

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([float(w) for w in weights.values()]),
    )
    weight = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    weight = F.lit([float(w) for w in weights])[(F.col("place") - 1) % len(weights)]

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_window_columns(
            sources, [], [SortKey("source")], running={"place": "1"}
        )
        return numbered.withColumn("weight", weight)

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget: float,
    max_epochs: int,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and its supporting statistics.

    The sources share ``budget`` times the total ``size``, which defaults to `word_count`. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. A few long documents can make a small source miss
    its target, so each source is sampled with whichever of the ``seeds`` minimizes the error.

    Null is treated as a regular source. A source with no words, or with a null or non-positive
    weight, has target 0 and no copies. Rows with the same key, including null, share a random draw.
    """
    if budget < 0 or max_epochs < 1 or not seeds:
        raise UsageError("A mix needs a budget of 0 or more, an epoch and a seed")
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    doc_sizes = docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size")
    )
    doc_sizes = stored(doc_sizes, "sizes")
    sources = weights(
        doc_sizes.groupBy("source").agg(*aliased_exprs(source_size="sum(size)"))
    ).selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"double({max_epochs} * source_size) AS most",
    )
    sources = stored(sources, "sources")
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, budget), F.col("most")
    )
    rates = sources.select("source", "source_size", target.alias("target")).selectExpr(
        "*", "coalesce(try_divide(target, source_size), 0D) AS rate"
    )
    plan = stored(_with_best_seed(doc_sizes, rates, seeds), "rates")

    output_columns = ["size", "source_size", "target", "copies"]
    docs_with_size = docs.select(
        *passthrough_columns(docs, output_columns), size.alias("size")
    )
    return join_lookup(docs_with_size, plan, F.col(key), source=F.col(source)).select(
        "row.*",
        "source_size",
        "target",
        _sample_copy_count(F.col("row")[key], F.col("seed")).alias("copies"),
    )


def upsample_documents(planned_docs: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result ``copies`` times, indexed by ``copy``."""
    copy_indices = F.expr("IF(copies > 0, sequence(0L, copies - 1), NULL)")
    return planned_docs.select(
        *passthrough_columns(planned_docs, ["copy"]),
        F.explode(copy_indices).alias("copy"),
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Increase the words per unit weight until uncapped sources absorb the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("most")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _with_best_seed(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def compute_error(seed: Column) -> Column:
        sampled_size = F.sum(F.col("size") * _sample_copy_count(F.col("id"), seed))
        return F.struct(
            F.abs(sampled_size - F.col("target")).alias("miss"), seed.alias("seed")
        )

    best_seed = F.array_min(
        F.array(*(compute_error(F.lit(seed).cast("long")) for seed in seeds))
    )["seed"]
    docs_with_rates = lookup_join(doc_sizes, rates, ["source"], "id, size")
    return docs_with_rates.groupBy(*rates.columns).agg(best_seed.alias("seed"))


def _sample_copy_count(key: Column, seed: Column) -> Column:
    uniform_draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / 2**53
    base_copies = F.floor("rate")
    return base_copies + (uniform_draw < F.col("rate") - base_copies).cast("long")
