"""Jobs that train a model on historical rows, persist it, and use it to score later rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null
from tablewarden.functions.times import timestamp_ntz_lit, timestamp_lit
from tablewarden.models import login_habits, no_shows, write_volume
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.logins import account_per_name
from tablewarden.operators.ordered import add_row_numbers
from tablewarden.plans.defaults import EXTRACTED_AT
from tablewarden.schema.company import LOGIN_LOG, USER_ACCOUNTS
from tablewarden.schema.hospital import APPOINTMENTS
from tablewarden.sources.extracts import read_log, read_table
from tablewarden.workspace import materialize, get_output_store

WEEK_HOURS = 7 * 24


def change_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Fit a write-volume baseline per table and hour of day on one week, then score each hour of the next week."""
    hourly_counts = materialize(
        write_volume.count_hourly_entries(read_log(spark, data_dir))
    )
    fitted_baseline = write_volume.fit_baseline(
        write_volume.fill_missing_hours(hourly_counts, start, WEEK_HOURS)
    )
    baseline = get_output_store(spark, output, "write-volume").publish_rows(
        "baseline", fitted_baseline
    )
    next_week = write_volume.fill_missing_hours(
        hourly_counts, start + timedelta(hours=WEEK_HOURS), WEEK_HOURS
    )
    return write_volume.score_hours(next_week, baseline)


def no_show_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    split_at: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Train a no-show model on the appointments before ``split_at`` and score the later ones.

    Cancelled appointments are excluded. ``no_show`` is the actual outcome, or null for pending appointments.
    """
    appointments = read_table(spark, data_dir, APPOINTMENTS)
    is_training = F.col("scheduled_at") < timestamp_lit(split_at)
    store = get_output_store(spark, output, "no-show-model")
    no_shows.train(appointments.rows.where(is_training), store)

    scoring_set = appointments.where(
        ~is_training & F.col("status").isin("done", "no_show", "pending")
    ).distinct()
    scored = no_shows.NoShowModel.load(store).score(scoring_set.rows)
    return scored.select("id", no_shows.no_show_label().alias("no_show"), "probability")


def login_anomaly_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
    recent: timedelta = timedelta(days=3),
) -> DataFrame:
    """Rank recent login attempts on existing accounts by anomaly score relative to each account's history.

    ``place`` 1 is the most anomalous. The columns ending in ``_bits`` give each feature's contribution.
    """
    accounts = account_per_name(read_table(spark, data_dir, USER_ACCOUNTS).rows, "role")
    attempts = read_table(spark, data_dir, LOGIN_LOG).where(all_not_null("success"))
    is_recent = F.col("attempted_at") >= timestamp_ntz_lit(now - recent)
    training_set, scoring_set = (
        lookup_join(
            attempts.where(period_filter).distinct().rows,
            accounts,
            ["username"],
            "inner",
        )
        for period_filter in (~is_recent, is_recent)
    )

    profiles = get_output_store(spark, output, "login-habits").publish_rows(
        "habits", login_habits.fit_login_profiles(training_set)
    )
    scored = materialize(login_habits.score_attempts(scoring_set, profiles))
    ranked = add_row_numbers(
        scored.withColumn("ordinariness", -F.col("score")),
        ["ordinariness", "attempt_id"],
        "place",
    )
    return ranked.select("place", *scored.columns)
