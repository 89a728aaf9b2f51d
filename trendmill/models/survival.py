"""Predict the probability that a trending video is still on a region's chart the next day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.functions.times import hours_between
from trendmill.models.backtest import split_at_last_known_day
from trendmill.operators.salted import lookup_join
from trendmill.runtime import materialize
from trendmill.sources.charts import read_observations

# The age feature is capped at this many days, beyond which age no longer matters.
AGE_LIMIT = 10
_AGE = f"greatest({hours_between('published', 'last_seen')} / 24, 0)"
_ABSENCE_HOURS = hours_between("last_seen", "chart_closed")
# Every feature is known by the end of the example's own day, so there is no target leakage.
FEATURES = {
    "closing_rank": "ln(last_position)",
    "closing_depth": "last_position / chart_length",
    "slide": "ln(last_position / first_position)",
    "off_peak": "ln(last_position / best_position)",
    "hours_absent": _ABSENCE_HOURS,
    "dropped_out": f"IF({_ABSENCE_HOURS} > 1, 1, 0)",
    "hours_present": hours_between("first_seen", "last_seen"),
    "age": f"least({_AGE}, {AGE_LIMIT})",
    "evergreen": f"IF({_AGE} > {AGE_LIMIT}, 1, 0)",
    "log_views": "ln(1D + greatest(views, 0))",
    "view_growth": "ln(1D + greatest(views, 0)) - ln(1D + greatest(first_views, 0))",
}


def chart_days(observations: DataFrame) -> DataFrame:
    """Aggregate chart observations into position and view statistics per region, day and video."""
    return observations.groupBy("region", "day", "song_id").agg(
        *aliased_exprs(
            first_seen="min(seen_at)",
            last_seen="max(seen_at)",
            first_position="min_by(position, seen_at)",
            last_position="max_by(position, seen_at)",
            best_position="min(position)",
            worst_position="max(position)",
            first_views="min(song_view_count)",
            views="max(song_view_count)",
            published="min(song_published_dt)",
        )
    )


def survival_examples(daily_df: DataFrame) -> DataFrame:
    """Compute the `FEATURES` and the ``stayed`` label from the output of `chart_days`."""
    key_columns = ["region", "day", "song_id"]
    chart_stats = daily_df.groupBy("region", "day").agg(
        *aliased_exprs(
            chart_closed="max(last_seen)", chart_length="max(worst_position)"
        )
    )
    next_day = daily_df.selectExpr(
        "region", "date_sub(day, 1) AS day", "song_id", "true AS stayed"
    )
    return (
        lookup_join(daily_df, chart_stats, ["region", "day"], "song_id")
        .join(next_day, key_columns, "left")
        .selectExpr(
            *key_columns,
            "stayed IS NOT NULL AS stayed",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def fit_logistic_sql(train_df: DataFrame) -> str:
    """Fit a logistic regression, and return it as a SQL expression over the `FEATURES`."""
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(stayed)"
    ).first()
    if num_positives in (0, num_examples):
        # With fewer than two classes there is nothing to fit; use the Laplace-smoothed base rate.
        return f"{(num_positives + 1) / (num_examples + 2)}D"
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(
        vectors.selectExpr("features", "CAST(stayed AS DOUBLE) AS label")
    )
    weights = zip(model.coefficients.toArray().tolist(), FEATURES, strict=True)
    margin = " + ".join(
        [f"{model.intercept}D", *(f"{w}D * {name}" for w, name in weights)]
    )
    return f"1 / (1 + exp(-({margin})))"


def predict_chart_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Train on earlier days and score the last day whose outcome is known."""
    observations = read_observations(
        spark, tables, "song_view_count", "song_published_dt"
    )
    daily_df = materialize(chart_days(observations), "chart-days")
    examples = materialize(survival_examples(daily_df), "survival-examples")
    train_df, test_df = split_at_last_known_day(examples, daily_df)
    probability_expr = f"{fit_logistic_sql(train_df)} AS probability"
    return test_df.selectExpr("region", "day", "song_id", "stayed", probability_expr)
