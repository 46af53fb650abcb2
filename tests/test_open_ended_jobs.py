"""Tests for jobs with no exact SQL equivalent, using brute force, round trips, error bounds or holdout accuracy."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from tablewarden.plans import (
    attacks,
    backups,
    drift,
    forecasts,
    hospital_reports,
    seeding,
    writes,
)
from tablewarden.plans.attacks_sql import (
    EXACT_FAILURES_PER_USERNAME,
    EXACT_SPRAY_SOURCES,
)
from tablewarden.plans.backups_sql import MANIFEST_COUNTS
from tablewarden.plans.drift_sql import EXACT_DIFFERENTIAL_SIZES, EXACT_STALE_SHARES
from tablewarden.plans.hospital_reports_sql import SORTED_STAY_LENGTHS
from tablewarden.plans.seeding_sql import BED_LAYOUT
from tablewarden.schema.company import LOGIN_ATTEMPTS, USER_ACCOUNTS
from tablewarden.schema.hospital import APPOINTMENTS
from tests import brute_force
from tests.helpers import T0, assert_same_table, records, rows, sql, sql_rows
from tests.odd_extract import write_table


def read_log_entries(data_dir):
    return sql(data_dir, "SELECT DISTINCT * FROM change_log").to_pylist()


def test_manifest_covers_all_tables(spark, data_dir):
    manifest = backups.full_backup(spark, data_dir).toArrow()
    assert_same_table(
        manifest.drop_columns("fingerprint"), sql(data_dir, MANIFEST_COUNTS)
    )
    assert len(manifest["fingerprint"].unique()) == 8


def test_synthetic_beds_match_layout_and_status_distribution(spark, data_dir):
    beds = seeding.synthesize_beds(spark, data_dir).toArrow()
    assert_same_table(beds.drop_columns("status"), sql(data_dir, BED_LAYOUT))
    status_counts = Counter(beds["status"].to_pylist())
    for status, probability in {"free": 0.60, "occupied": 0.34, "repair": 0.06}.items():
        assert abs(status_counts[status] / len(beds) - probability) <= 2.5 / math.sqrt(
            len(beds)
        )


def test_password_spray_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(rows(attacks.approx_spray_sources(spark, data_dir)))
    exact = sorted(sql_rows(data_dir, EXACT_SPRAY_SOURCES))
    for (*key, estimate), (*exact_key, username_count) in zip(
        estimates, exact, strict=True
    ):
        assert key == exact_key and abs(estimate - username_count) <= max(
            2, 0.1 * username_count
        )


def test_most_attacked_users_includes_heavy_hitters_and_excludes_rare_usernames(
    spark, data_dir
):
    exact = dict(sql_rows(data_dir, EXACT_FAILURES_PER_USERNAME))
    total = sum(exact.values())
    reported = rows(attacks.approx_most_attacked_users(spark, data_dir))
    assert {name for name, failures in exact.items() if failures >= 0.01 * total} <= {
        name for name, *_ in reported
    }
    for name, estimate, reported_total in reported:
        assert reported_total == total and exact[name] >= 0.005 * total >= abs(
            estimate - exact[name]
        )


def test_differential_size_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(rows(drift.approx_differential_size(spark, data_dir)))
    exact = sorted(sql_rows(data_dir, EXACT_DIFFERENTIAL_SIZES))
    for (*key, estimate), (*exact_key, size) in zip(estimates, exact, strict=True):
        assert key == exact_key and abs(estimate - size) <= max(3, 0.05 * size)


def test_stay_length_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    estimates = sorted(rows(hospital_reports.approx_stay_lengths(spark, data_dir)))
    for actual, (*ward, lengths) in zip(
        estimates, sorted(sql_rows(data_dir, SORTED_STAY_LENGTHS)), strict=True
    ):
        count = len(lengths)
        assert actual[:3] == (*ward, count)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:]):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count))
            assert lengths[min_rank - 1] <= estimate <= lengths[max_rank - 1]


def test_sampled_drift_is_within_tolerance(spark, data_dir):
    exact = {
        table_name: stats
        for table_name, *stats in sql_rows(data_dir, EXACT_STALE_SHARES)
    }
    estimates = rows(drift.backup_drift_sample(spark, data_dir))
    assert sorted(table_name for table_name, *_ in estimates) == sorted(exact)
    for table_name, backup_rows, sample_size, stale_fraction in estimates:
        assert backup_rows == exact[table_name][0]
        assert abs(sample_size - backup_rows / 10) <= 1.5 * math.sqrt(backup_rows) + 1
        assert (
            abs(stale_fraction - exact[table_name][1]) <= 2.5 / math.sqrt(sample_size)
            if sample_size
            else stale_fraction is None
        )


def test_full_sample_returns_exact_drift(spark, odd_dir):
    drift_df = drift.backup_drift_sample(spark, odd_dir, share=1.0).drop("sampled_rows")
    assert_same_table(drift_df.toArrow(), sql(odd_dir, EXACT_STALE_SHARES))


def test_no_show_model_meets_holdout_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = records(forecasts.no_show_model(spark, sample_dir))
    lead_times = dict(
        sql_rows(
            sample_dir,
            "SELECT id, epoch_us(scheduled_at) - epoch_us(created_at) FROM appointments",
        )
    )
    labelled = [row for row in scored if row["no_show"] is not None]
    labels = [row["no_show"] for row in labelled]
    model_auc = brute_force.compute_roc_auc(
        labels, [row["probability"] for row in labelled]
    )
    assert model_auc >= brute_force.compute_roc_auc(
        labels, [lead_times[row["id"]] for row in labelled]
    )

    scored_ids = {row["id"] for row in scored}
    appointments = pq.read_table(f"{sample_dir}/appointments.parquet").to_pylist()
    masked_appointments = [
        {**row, "status": "pending", "notes": None} if row["id"] in scored_ids else row
        for row in appointments
    ]
    write_table(tmp_path, APPOINTMENTS, masked_appointments[::-1])
    rescored = records(forecasts.no_show_model(spark, str(tmp_path)))
    assert {row["id"]: row["probability"] for row in rescored} == {
        row["id"]: row["probability"] for row in scored
    }


@pytest.mark.parametrize("shortest, longest", [(60, 360), (0, 1)])
def test_no_show_model_handles_any_lead_time_scale(spark, tmp_path, shortest, longest):
    rng = random.Random(4)
    appointments = []
    lead_fractions = {}
    for appointment_id in range(3000):
        lead_fractions[appointment_id], scheduled_at = rng.random(), datetime(
            2025, 4, 1
        ) + timedelta(days=rng.uniform(-60, 60))
        created_at = scheduled_at - timedelta(
            days=shortest + (longest - shortest) * lead_fractions[appointment_id]
        )
        status = (
            "no_show"
            if rng.random() < 0.05 + 0.6 * lead_fractions[appointment_id]
            else "done"
        )
        row = (
            appointment_id,
            rng.randrange(500),
            1,
            scheduled_at,
            status,
            None,
            created_at,
        )
        appointments.append(dict(zip(APPOINTMENTS.column_names, row)))
    write_table(tmp_path, APPOINTMENTS, appointments)
    ids, labels, probabilities = zip(
        *rows(forecasts.no_show_model(spark, str(tmp_path)))
    )
    baseline_auc = brute_force.compute_roc_auc(
        labels, [lead_fractions[appointment_id] for appointment_id in ids]
    )
    assert (
        brute_force.compute_roc_auc(labels, probabilities) >= baseline_auc - 0.01 > 0.65
    )


def test_no_show_model_scores_all_edge_case_appointments(spark, odd_dir):
    scored = forecasts.no_show_model(spark, odd_dir).toArrow()
    expected_sql = """
        SELECT DISTINCT id, nullif(status, 'pending') = 'no_show' AS no_show FROM appointments
        WHERE scheduled_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND status IN ('done', 'no_show', 'pending')
    """
    assert_same_table(scored.drop_columns("probability"), sql(odd_dir, expected_sql))
    assert all(0 < probability < 1 for probability in scored["probability"].to_pylist())


def test_account_takeover_ranks_first_despite_prior_failures_from_same_ip(
    spark, tmp_path
):
    # Synthetic logins: each user normally logs in from a single IP address during office hours.
    rng, users = random.Random(9), ["ada", "bo", "cy"]
    normal_logins = [
        (user, f"10.0.0.{n}", True, day, rng.randrange(3))
        for n, user in enumerate(users)
        for day in range(30)
    ]
    failed_logins = [("bo", "203.0.113.9", False, day, 9) for day in range(5, 30)]
    anomalous_logins = [
        ("nobody", "203.0.113.9", True, 1, 9),
        (None, None, None, 1, 0),
        ("bo", "203.0.113.9", True, 1, 9),
    ]
    attempts = [
        dict(
            zip(
                LOGIN_ATTEMPTS.column_names,
                (n, *login_fields, T0 - timedelta(days=day, hours=hour)),
            )
        )
        for n, (*login_fields, day, hour) in enumerate(
            normal_logins + failed_logins + anomalous_logins
        )
    ]
    write_table(tmp_path, LOGIN_ATTEMPTS, attempts + attempts[-3:])
    write_table(
        tmp_path,
        USER_ACCOUNTS,
        [{"account_id": n, "username": user} for n, user in enumerate(users * 2)],
    )

    ranking = records(
        forecasts.login_anomaly_ranking(spark, str(tmp_path)).orderBy("place")
    )
    assert [row["place"] for row in ranking] == list(
        range(1, len({row["attempt_id"] for row in ranking}) + 1)
    )
    assert ranking[0]["attempt_id"] == attempts[-1]["attempt_id"]
    assert ranking[0]["score"] > 2 * ranking[1]["score"]
