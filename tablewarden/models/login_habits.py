"""Per-account login profiles and anomaly scores for new login attempts.

An attempt has three features: IP address, hour of day and outcome. Each feature's surprisal is
``-log2`` of the fraction of the account's past attempts with the same value, and the score is their
sum in bits. Addresses and hours are learned from successful logins only, so that an attacker's
failed attempts do not make the attacker's address look normal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.combine import lookup_join

# Assumed number of distinct values per feature. An account with no history gets a uniform prior over them.
FEATURE_CARDINALITIES = {"address": 256, "hour": 24, "outcome": 2}
# Weight of the uniform prior relative to the account's own history, as a pseudo-count of attempts.
PRIOR_ATTEMPTS = 4


def fit_login_profiles(attempts: DataFrame) -> DataFrame:
    """Count attempts per ``username``, ``trait`` and ``value`` as ``seen``. Expects attempts with a known outcome."""
    feature_values = attempts.select(
        "username", "success", F.explode(_build_feature_map()).alias("trait", "value")
    )
    return (
        feature_values.where(F.col("success") | (F.col("trait") == "outcome"))
        .groupBy("username", "trait", "value")
        .agg(F.count(F.lit(1)).alias("seen"))
    )


def score_attempts(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each feature's surprisal (``address_bits``, ``hour_bits``, ``outcome_bits``) and their sum, ``score``."""
    totals = (
        profiles.groupBy("username")
        .pivot("trait", list(FEATURE_CARDINALITIES))
        .sum("seen")
    )
    scored = lookup_join(attempts, totals, ["username"])
    for feature, cardinality in FEATURE_CARDINALITIES.items():
        value_counts = profiles.where(F.col("trait") == feature).drop("trait")
        probability = (F.zeroifnull("seen") + PRIOR_ATTEMPTS / cardinality) / (
            F.zeroifnull(feature) + PRIOR_ATTEMPTS
        )
        joined = lookup_join(
            scored.withColumn("value", _build_feature_map()[feature]),
            value_counts,
            ["username", "value"],
        )
        scored = joined.withColumn(f"{feature}_bits", -F.log2(probability)).drop(
            "value", "seen", feature
        )
    return scored.withColumn(
        "score", sum(F.col(f"{feature}_bits") for feature in FEATURE_CARDINALITIES)
    )


def _build_feature_map() -> Column:
    features = {
        "address": F.coalesce("ip_address", F.lit("unknown")),
        "hour": F.hour("attempted_at").cast("string"),
        "outcome": F.col("success").cast("string"),
    }
    return F.create_map(
        *(column for name, value in features.items() for column in (F.lit(name), value))
    )
