"""Time-based train/test split for the next-day models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_at_last_known_day(
    examples: DataFrame, daily_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, testing on the last day with a known next-day outcome.

    The test day is the day before the maximum ``day`` in ``daily_df``. Training uses only earlier
    examples, whose outcomes were known by then, so no future data leaks into the model.
    """
    test_day = F.lit(daily_df.selectExpr("date_sub(max(day), 1)").first()[0])
    return examples.where(F.col("day") < test_day), examples.where(
        F.col("day") == test_day
    )
