"""Boundary tests for reports, using small inputs and hand-calculated expected results.

All names, passwords and malformed row images are synthetic test data.
"""

from datetime import datetime, timedelta

import pytest

from tablewarden.plans import attacks, directories, drift, forecasts, incidents
from tablewarden.schema.change_log import CHANGE_LOG
from tests.helpers import T0, make_log_entry, at_minute, rows
from tests.odd_extract import EXTRACT_SPECS, TICK, write_table

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes rows (tuples of each table's leading columns) to an extract and runs a job on it."""

    def run_report(job, tables, **options):
        for spec in (*EXTRACT_SPECS, CHANGE_LOG):
            write_table(
                tmp_path,
                spec,
                [
                    dict(zip(spec.column_names, row))
                    for row in tables.get(spec.name, [])
                ],
            )
        return job(spark, str(tmp_path), **options)

    return run_report


def collect_sorted_rows(df):
    return sorted(
        rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def test_mass_change_requires_three_distinct_rows_and_two_percent_of_table_in_one_minute(
    report,
):
    def make_deletes(table_name, first_seq, row_ids, last_timestamp):
        timestamps = [T0, T0, last_timestamp]
        return [
            make_log_entry(
                first_seq + n,
                "DELETE",
                row_ids[n],
                table_name=table_name,
                at=timestamps[n],
            )
            for n in range(3)
        ]

    log = make_deletes("beds", 10, [1, 2, 3], at_minute(1) - TICK) + make_deletes(
        "stays", 20, [1, 2, 3], T0
    )
    log += make_deletes("doctors", 30, [1, 2, 2], T0) + make_deletes(
        "patients", 40, [1, 2, 3], at_minute(1)
    )
    tables = {"beds": zip(range(150)), "stays": zip(range(151)), "change_log": log}
    assert rows(report(incidents.mass_change_alerts, tables)) == [
        ("beds", "DELETE", T0, 3, 150, 10, 12)
    ]


def test_recovery_loss_includes_all_entries_after_cutoff_position_regardless_of_timestamp(
    report,
):
    log = [
        make_log_entry(1, "DELETE", 1, at=T0),
        make_log_entry(2, "UPDATE", 1, "{", at=T0 + TICK, batch=2),
        make_log_entry(3, "DELETE", 1, at=at_minute(-5), batch=2),
        make_log_entry(4, "INSERT", 2, {}, at=at_minute(-5), by="App"),
    ]
    assert collect_sorted_rows(
        report(incidents.recovery_loss_report, {"change_log": log + log}, target=T0)
    ) == [
        ("owners", "App", 1, 0, 0, 1, 1, at_minute(-5)),
        ("owners", "app", 0, 1, 1, 1, 1, T0 + TICK),
    ]


def test_anomaly_score_divides_by_max_of_stddev_sqrt_mean_and_one(report):
    # Baseline: 12:00 has 4 entries every day; 13:00 has 7 on the first day only, so its standard deviation is sqrt(6).
    minutes = (
        [day * MINUTES_PER_DAY for day in range(7)] * 4
        + [60] * 7
        + [7 * MINUTES_PER_DAY + 59] * 10
        + [7 * MINUTES_PER_DAY + 120] * 3
    )
    log = [
        make_log_entry(seq, "DELETE", 1, at=at_minute(minute))
        for seq, minute in enumerate(minutes)
    ]
    scored_rows = collect_sorted_rows(
        report(forecasts.change_volume_anomalies, {"change_log": log + log})
    )
    assert len(scored_rows) == 168 and scored_rows[0][1] == at_minute(
        7 * MINUTES_PER_DAY
    )
    assert [row[2:] for row in scored_rows[:4]] == [
        (10, 4, 3),
        (0, 1, pytest.approx(-(6**-0.5))),
        (3, 0, 3),
        (0, 0, 0),
    ]


def test_injection_probe_requires_quote_keyword_and_external_ip(report):
    login_inputs = [
        ("' OR 1", "192.0.20.1"),
        ("' or 1", "192.0.20.1"),
        ("' or 1", "192.0.20.1"),
        ("o'hara", "192.0.20.1"),
    ]
    login_inputs += [
        ("a--", "192.0.20.1"),
        ("'or'", "192.0.20.1"),
        ("';", "192.0.2.1"),
        ("';", None),
    ]
    attempts = [
        (n, *pair, None, at_minute(n) if n else None)
        for n, pair in enumerate(login_inputs)
    ]
    probes_df = report(
        attacks.injection_probe_report, {"login_attempts": attempts + attempts}
    )
    assert rows(probes_df) == [("192.0.20.1", 3, 2, at_minute(1), at_minute(2))]


def test_role_roster_sorts_by_code_point_and_is_empty_without_roles(report):
    accounts = [
        (n, None, None, None, role)
        for n, role in enumerate([None, "é", "user", "user", "Z"])
    ]
    assert rows(report(directories.role_roster, {"user_accounts": accounts})) == [
        ("Z:1, user:2, é:1", 4)
    ]
    assert rows(report(directories.role_roster, {"user_accounts": accounts[:1]})) == []


def test_account_lookup_matches_user_input_literally(report):
    accounts = [
        (1, "ada", None, None, "Z"),
        (2, "ada", None, None, "a"),
        (3, "a_a"),
        (4, None, None, None, "x"),
    ]
    attempts = list(enumerate(["ada", "ada", "Ada", "a_a", "%", "ada' --", None]))
    lookup_df = report(
        directories.account_lookup_bound,
        {"user_accounts": accounts, "login_attempts": attempts},
    )
    assert collect_sorted_rows(lookup_df) == [
        (None, 0, None),
        ("%", 0, None),
        ("Ada", 0, None),
        ("a_a", 1, None),
        ("ada", 2, "a"),
        ("ada' --", 0, None),
    ]


def test_backup_without_subsequent_writes_reports_zero_exposure(report):
    friday = datetime(2025, 6, 6, 18)
    day = timedelta(days=1)
    timestamps = [friday, friday + day - TICK, friday + 3 * day]
    log = [
        make_log_entry(seq, "DELETE", 1, at=timestamp)
        for seq, timestamp in enumerate(timestamps)
    ]
    exposure_df = report(
        drift.backup_schedule_exposure,
        {"change_log": log},
        weekday_hours=[9, 18],
        weekend_hours=[18],
    )
    assert collect_sorted_rows(exposure_df) == [
        (friday, 2, 1, 2, timestamps[1]),
        (friday + day, 0, 0, 0, None),
        (friday + 2 * day, 0, 0, 0, None),
        (datetime(2025, 6, 9, 9), 0, 0, 0, None),
        (timestamps[2], 1, 1, 1, timestamps[2]),
    ]
