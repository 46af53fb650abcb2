"""Batch jobs that detect attack patterns in the full login history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.graphs import connected_components
from tablewarden.operators.logins import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    SOURCE,
    account_per_name,
    failed,
)
from tablewarden.operators.sweeps import count_in_trailing_window
from tablewarden.schema.company import LOGIN_LOG, USER_ACCOUNTS
from tablewarden.sources.extracts import read_table
from tablewarden.workspace import materialize

# A username containing a single quote and any of these patterns is flagged as a SQL injection attempt.
INJECTION_MARKS = r"(?i) or |union|--|/\*|;"
OFFICE_GATEWAYS = "192.0.2.%"

# 2^12 HyperLogLog registers give a 1.6% standard error; low-cardinality sketches are small and nearly exact.
SPRAY_SKETCH_BITS = 12
# This many counters keep the frequent-items sketch error below 0.05% of total failures.
TRACKED_USERNAMES = 10_000


def injection_probe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external IPs that submit SQL injection patterns as usernames. An apostrophe alone is not flagged."""
    username = F.col("username")
    is_probe = (
        username.contains("'")
        & username.rlike(INJECTION_MARKS)
        & ~F.col("ip_address").like(OFFICE_GATEWAYS)
    )
    probes = _read_login_attempts(spark, data_dir).where(is_probe).distinct()
    return probes.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_distinct("username").alias("variants"),
        F.min("attempted_at").alias("first_seen"),
        F.max("attempted_at").alias("last_seen"),
    )


def suspicious_login_history(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = ALERT_WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Find every failed attempt that would have triggered the failed-login alert."""
    failures = _read_login_attempts(spark, data_dir).where(failed()).drop("success")
    match_all = F.lit(True)
    window_counts = count_in_trailing_window(
        failures,
        "attempt_id",
        SOURCE,
        "attempted_at",
        window,
        counted=match_all,
        asking=match_all,
        include_ties=True,
        with_first=True,
    )
    alerts = window_counts.where(F.col("window_count") >= threshold)
    return alerts.withColumnsRenamed(
        {"window_count": "attempt_count", "window_first": "first_attempt"}
    )


def success_after_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = ALERT_WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Find successful logins shortly after repeated failures for the same username, with the account's role."""
    window_counts = count_in_trailing_window(
        _read_login_attempts(spark, data_dir).where(
            all_not_null("username", "success")
        ),
        "attempt_id",
        ["username"],
        "attempted_at",
        window,
        counted=failed(),
        asking=F.col("success"),
        include_ties=False,
    )
    flagged_logins = window_counts.withColumnRenamed("window_count", "failures").where(
        F.col("failures") >= threshold
    )
    roles = account_per_name(read_table(spark, data_dir, USER_ACCOUNTS).rows, "role")
    return lookup_join(flagged_logins.drop("success"), roles, ["username"])


def attack_clusters(
    spark: SparkSession, data_dir: str, *, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Cluster IP addresses into attack campaigns, linking those with repeated failures on the same username.

    Each cluster is identified by its minimum IP address.
    """
    failures = _read_login_attempts(spark, data_dir).where(
        failed() & all_not_null(*SOURCE)
    )
    failure_counts = failures.groupBy(*SOURCE).agg(
        F.count_distinct("attempt_id").alias("failures")
    )
    targets = materialize(
        failure_counts.where(F.col("failures") >= threshold).select(*SOURCE)
    )
    # Linking each IP to one anchor per username gives the same components as all pairs, with a linear edge count.
    anchors = targets.groupBy("username").agg(F.min("ip_address").alias("anchor"))
    edges = (
        lookup_join(targets, anchors, ["username"], "inner")
        .select("ip_address", "anchor")
        .toDF("a", "b")
    )

    username_counts = anchors.groupBy(F.col("anchor").alias("node")).count()
    members = materialize(
        connected_components(edges).join(username_counts, "node", "left")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_ip"),
        F.count(F.lit(1)).alias("cluster_addresses"),
        F.sum("count").alias("cluster_usernames"),
    )
    addresses = members.select(F.col("node").alias("ip_address"), "component")
    return lookup_join(addresses, clusters, ["component"], "inner").drop("component")


def approx_spray_sources(
    spark: SparkSession, data_dir: str, *, min_failures: int = 10
) -> DataFrame:
    """Detect password spraying: estimate distinct failed usernames per IP with at least ``min_failures`` failures."""
    # Hash first to reduce shuffle size and to count the empty username, which the sketch would otherwise skip.
    username_hash = F.when(all_not_null("username"), F.xxhash64("username")).alias(
        "name"
    )
    failures = _read_login_attempts(spark, data_dir).where(
        failed() & all_not_null("ip_address")
    )
    return (
        failures.select("attempt_id", "ip_address", username_hash)
        .distinct()
        .groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.hll_sketch_agg("name", SPRAY_SKETCH_BITS).alias("names"),
        )
        .where(F.col("failures") >= min_failures)
        .select(
            "ip_address", "failures", F.hll_sketch_estimate("names").alias("usernames")
        )
    )


def approx_most_attacked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the usernames that account for roughly 1% or more of failed logins.

    A fixed-size sketch avoids an exact count per username. The 0.75% threshold leaves a margin well above
    the sketch's error, so no username at 1% is missed and none below 0.5% is reported.
    """
    failures = _read_login_attempts(spark, data_dir).where(
        failed() & all_not_null("username")
    )
    top_k_summary = (
        failures.select("attempt_id", "username")
        .distinct()
        .agg(
            F.expr(f"approx_top_k(username, 200, {TRACKED_USERNAMES})").alias("top"),
            F.count(F.lit(1)).alias("total_failures"),
        )
    )
    top_usernames = top_k_summary.select(
        F.inline("top").alias("username", "failures"), "total_failures"
    )
    return top_usernames.where(F.col("failures") >= 0.0075 * F.col("total_failures"))


def _read_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOGIN_LOG).rows
