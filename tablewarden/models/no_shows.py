"""Predict the probability that a patient misses an appointment.

The model is a logistic regression on booking lead time, time of day, a weekend indicator and the
patient's no-show rate for other appointments. Training is distributed and uses all training rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null
from tablewarden.functions.times import utc_timestamp_to_ntz
from tablewarden.operators.combine import lookup_join
from tablewarden.schema import Table
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.store import TableStore
from tablewarden.workspace import materialize, drop_scratch_tables

# Pseudo-count of visits used to smooth a patient's no-show rate towards the overall rate.
PRIOR_VISITS = 8
# L2 regularization strength, expressed as a number of appointments.
PENALTY_VISITS = 10
# Significant digits kept in saved weights. Further digits depend on task completion order.
SAVED_DIGITS = 5

_MICROS_PER_DAY = 86_400_000_000


def no_show_label() -> Column:
    """Return true for a no-show, false for a completed visit, and null if the outcome is unknown."""
    return F.when(F.col("status").isin("done", "no_show"), F.col("status") == "no_show")


def train(appointments: DataFrame, store: TableStore) -> None:
    """Train on deduplicated appointments with a known outcome, and save the model to ``store``."""
    labelled = appointments.withColumn("label", no_show_label().cast("int")).where(
        all_not_null("label", "scheduled_at")
    )
    outcomes = labelled.select(
        "id", "patient_id", "scheduled_at", "created_at", "label"
    ).distinct()
    patient_history = outcomes.groupBy("patient_id").agg(
        F.count("label").alias("visits"), F.sum("label").alias("misses")
    )
    staged_history = store.stage(
        Table.of("records", patient_history),
        {"visits": F.sum("visits"), "misses": F.sum("misses")},
    )
    num_visits = staged_history.stats["visits"] or 0
    num_no_shows = staged_history.stats["misses"] or 0
    overall_rate = (num_no_shows + 1) / (num_visits + 2)

    # Exclude each visit's own outcome from the patient's history to avoid target leakage.
    leave_one_out = {
        "visits": F.col("visits") - 1,
        "misses": F.col("misses") - F.col("label"),
    }
    with_history = lookup_join(
        outcomes, store.open(staged_history).rows, ["patient_id"]
    ).withColumns(leave_one_out)
    features = _build_features(overall_rate)
    examples = materialize(
        with_history.select(F.array(*features.values()).alias("traits"), "label")
    )
    # One synthetic example per class keeps the fit well defined when the data is empty or has a single class.
    synthetic_rows = [([0.0] * len(features), label) for label in (0, 1)]
    training_df = examples.unionByName(
        create_literal_df(
            store.spark, synthetic_rows, "traits array<double>, label int"
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=PENALTY_VISITS / (num_visits + 2), tol=1e-4
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("traits"))
    )
    drop_scratch_tables(examples)

    intercept, *weights = (
        float(f"{weight:.{SAVED_DIGITS}g}")
        for weight in (model.intercept, *model.coefficients)
    )
    store.commit(
        [staged_history],
        intercept=intercept,
        weights=dict(zip(features, weights)),
        overall_rate=overall_rate,
    )


@dataclass(frozen=True)
class NoShowModel:
    """A saved model: the regression weights and the per-patient attendance history from training."""

    records: DataFrame
    intercept: float
    weights: dict[str, float]
    overall_rate: float

    @classmethod
    def load(cls, store: TableStore) -> NoShowModel:
        snapshot = store.latest()
        return cls(snapshot.rows("records"), **snapshot.notes)

    def score(self, appointments: DataFrame) -> DataFrame:
        """Add the no-show ``probability``. Patients with no history default to the overall no-show rate."""
        terms = (
            self.weights[name] * value
            for name, value in _build_features(self.overall_rate).items()
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        with_history = lookup_join(appointments, self.records, ["patient_id"])
        return with_history.select(
            *appointments.columns, probability.alias("probability")
        )


def _build_features(overall_rate: float) -> dict[str, Column]:
    scheduled_micros = F.unix_micros("scheduled_at")
    time_of_day_angle = (
        2 * math.pi * F.pmod(scheduled_micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_DAY
    )
    return {
        "lead_days": F.zeroifnull(
            (scheduled_micros - F.unix_micros("created_at")) / _MICROS_PER_DAY
        ),
        "habit": (F.zeroifnull("misses") + PRIOR_VISITS * overall_rate)
        / (F.zeroifnull("visits") + PRIOR_VISITS),
        "morning": F.sin(time_of_day_angle),
        "night": F.cos(time_of_day_angle),
        "weekend": (F.weekday(utc_timestamp_to_ntz(F.col("scheduled_at"))) >= 5).cast(
            "double"
        ),
    }
