"""PageRank over a co-occurrence graph, without materializing its pairwise edges.

The edge weight between two members is the total weight of the sets containing both. A member's
incoming contribution from a set is the sum of all its members' contributions minus its own. Each
iteration therefore takes one pass over the memberships, regardless of set size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.salted import lookup_join
from trendmill.runtime import materialize

ITERATIONS_PER_CHECKPOINT = 5
# Broadcast up to this many scores (a few dozen megabytes). Above that, use a shuffle join.
BROADCAST_SCORES = 1_000_000
# The shuffle join salts members of more sets than this, replicating the score to each bucket (``lane``).
SETS_PER_LANE = 10_000


def member_pagerank(
    memberships_df: DataFrame,
    member_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank and return ``(member_col, score)`` rows whose scores sum to 1.

    ``memberships_df`` has one row per set and member, with the set's ``set_id``, ``weight`` and
    ``set_size``, which must be at least 2.
    """
    members_df = materialize(
        memberships_df.groupBy(member_col)
        .agg(
            *aliased_exprs(
                strength="sum(weight * (set_size - 1))",
                lanes=f"ceil(count(*) / {SETS_PER_LANE})",
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS node"),
        "rank-members",
    )
    links = materialize(
        lookup_join(memberships_df, members_df, [member_col], "set_id").selectExpr(
            "set_id",
            "node",
            "weight",
            "strength",
            "lanes",
            "pmod(hash(set_id), lanes) AS lane",
        ),
        "rank-links",
    )
    num_members = members_df.count()
    join_scores = (
        _join_scores_broadcast
        if num_members <= BROADCAST_SCORES
        else _join_scores_shuffle
    )
    uniform_score = 1 / max(num_members, 1)
    scores_df = members_df.selectExpr("node", "lanes", f"{uniform_score}D AS score")
    contribution_expr = (
        "weight * (sum(score / strength) OVER (PARTITION BY set_id) - score / strength)"
    )
    next_score_expr = f"{(1 - damping) * uniform_score}D + {damping}D * sum(received)"
    for iteration in range(1, iterations + 1):
        scores_df = (
            join_scores(links, scores_df)
            .selectExpr("node", "lanes", f"{contribution_expr} AS received")
            .groupBy("node", "lanes")
            .agg(*aliased_exprs(score=next_score_expr))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df, "rank-scores")
    return members_df.join(scores_df, "node").select(member_col, "score")


def _join_scores_broadcast(links: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Broadcast-join the scores, so iterations between checkpoints reuse one shuffle of the links by set."""
    return links.repartition("set_id").join(
        F.broadcast(scores_df.drop("lanes")), "node"
    )


def _join_scores_shuffle(links: DataFrame, scores_df: DataFrame) -> DataFrame:
    salted_scores_df = scores_df.selectExpr(
        "node", "explode(sequence(0, lanes - 1)) AS lane", "score"
    )
    return links.join(salted_scores_df, ["node", "lane"])
