"""Tests for text, time and hash column expressions."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tablewarden.functions.hashing import (
    fingerprint,
    row_hash,
    uniform_draw,
    weighted_choice,
)
from tablewarden.functions.text import (
    cyclic_element_at,
    fill_template,
    normalize_email,
    preview,
    zero_padded,
)
from tablewarden.functions.times import (
    timestamp_ntz_lit,
    timestamp_lit,
    start_of_hour,
    start_of_minute,
    utc_timestamp_to_ntz,
    ntz_to_utc_timestamp,
)
from tablewarden.schema import TableSpec
from tablewarden.sources.literals import generate_series
from tests.helpers import column, rows, table

PAIRS = TableSpec.plain("pairs", a="string", b="string")


def evaluate(spark, *expressions):
    return rows(
        spark.range(1).select(
            *(expr.alias(f"c{i}") for i, expr in enumerate(expressions))
        )
    )[0]


def test_normalize_email_trims_spaces_but_not_tabs(spark):
    assert evaluate(spark, normalize_email(F.lit("  İ@X.Example\t "))) == (
        "i̇@x.example\t",
    )


def test_preview_truncates_by_code_point(spark):
    previews = (preview(F.lit(text), 2) for text in ("🙂🙂🙂", "", None))
    assert evaluate(spark, *previews) == ("🙂🙂...", "...", None)


def test_padding_does_not_truncate_and_templates_render_null_as_empty(spark):
    padded = zero_padded(F.lit(7), 2), zero_padded(F.lit(1234), 2)
    assert evaluate(spark, *padded, fill_template("%s/%s", F.lit(None), F.lit(3))) == (
        "07",
        "1234",
        "/3",
    )


def test_cyclic_element_at_wraps_in_both_directions(spark):
    assert evaluate(
        spark, *(cyclic_element_at("abc", F.lit(position)) for position in (0, 4, -1))
    ) == ("a", "b", "c")


def test_generate_series_is_inclusive_and_allows_empty_range(spark):
    assert column(generate_series(spark, 1, 3), "id") == [1, 2, 3]
    assert column(generate_series(spark, 1, 0), "id") == []


def test_time_conversions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 45, 7)
    offset_time = dst_gap_time.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=3))
    )
    ntz_col = timestamp_ntz_lit(dst_gap_time)
    assert evaluate(
        spark,
        utc_timestamp_to_ntz(timestamp_lit(offset_time)),
        ntz_to_utc_timestamp(ntz_col),
    ) == (dst_gap_time, offset_time)
    assert evaluate(
        spark,
        start_of_hour(ntz_col),
        start_of_minute(timestamp_ntz_lit(datetime(1969, 12, 31, 23, 59, 30))),
    ) == (
        datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59),
    )


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    def compute_fingerprint(*pairs):
        return (
            table(spark, PAIRS, pairs).rows.agg(fingerprint(row_hash(PAIRS))).first()[0]
        )

    assert compute_fingerprint(("a", None), ("b", "c")) == compute_fingerprint(
        ("b", "c"), ("a", None)
    )
    single_rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    fingerprints = [
        compute_fingerprint(),
        compute_fingerprint(("a", None), ("a", None)),
        *map(compute_fingerprint, single_rows),
    ]
    assert len(set(fingerprints)) == len(fingerprints)


def test_weighted_choice_matches_weights_regardless_of_partitioning(spark):
    def sample_choices(num_partitions, seed):
        choice = weighted_choice({"x": 6, "y": 3, "z": 1}, uniform_draw(seed, "id"))
        return rows(spark.range(10_000, numPartitions=num_partitions).select(choice))

    assert (
        sample_choices(1, seed=0)
        == sample_choices(7, seed=0)
        != sample_choices(7, seed=1)
    )
    counts = Counter(sample_choices(1, seed=0))
    assert all(
        abs(counts[(value,)] - expected) < 200
        for value, expected in {"x": 6000, "y": 3000, "z": 1000}.items()
    )
