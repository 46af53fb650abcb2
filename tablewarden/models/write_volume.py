"""Baseline write volume per table and hour of day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_lit, start_of_hour


def count_hourly_entries(change_log: DataFrame) -> DataFrame:
    """Count distinct ``entries`` per ``table_name`` and ``hour_start``. Hours with no entries are omitted."""
    grouped = change_log.groupBy(
        "table_name", start_of_hour(F.col("changed_at")).alias("hour_start")
    )
    return grouped.agg(F.count_distinct("seq").alias("entries"))


def fill_missing_hours(
    hourly_counts: DataFrame, start: datetime, num_hours: int
) -> DataFrame:
    """Return each table's counts for ``num_hours`` hours from ``start``, filling missing hours with 0."""
    offsets = (
        hourly_counts.select("table_name")
        .distinct()
        .withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1))))
    )
    grid = offsets.select(
        "table_name",
        F.timestamp_add("HOUR", "n", timestamp_ntz_lit(start)).alias("hour_start"),
    )
    return grid.join(hourly_counts, ["table_name", "hour_start"], "left").fillna(
        {"entries": 0}
    )


def fit_baseline(hourly_counts: DataFrame) -> DataFrame:
    """Compute the mean count (``expected``) and standard deviation (``spread``) per table and ``hour_of_day``.

    A few days of data can underestimate the variance, so ``spread`` is at least 1 and at least the
    standard deviation of a Poisson distribution with the same mean.
    """
    mean = F.avg("entries")
    return hourly_counts.groupBy(
        "table_name", F.hour("hour_start").alias("hour_of_day")
    ).agg(
        mean.alias("expected"),
        F.greatest(F.stddev_pop("entries"), F.sqrt(mean), F.lit(1.0)).alias("spread"),
    )


def score_hours(hourly_counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``expected`` and ``score``, the z-score of each hour's count against the baseline."""
    joined = hourly_counts.withColumn("hour_of_day", F.hour("hour_start")).join(
        baseline, ["table_name", "hour_of_day"]
    )
    z_score = (F.col("entries") - F.col("expected")) / F.col("spread")
    return joined.select(
        "table_name", "hour_start", "entries", "expected", z_score.alias("score")
    )
