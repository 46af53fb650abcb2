"""Tests for JSON row images and raw field extraction. Malformed inputs and sensitive values are synthetic."""

import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tablewarden.functions.images import (
    get_field_text,
    has_field,
    is_json_object,
    row_image,
)
from tablewarden.operators.log_analysis import get_column_changes
from tablewarden.operators.replay import parse_new_rows
from tablewarden.schema import TableSpec
from tablewarden.sources.literals import create_literal_df
from tests import brute_force
from tests.helpers import make_log_entry, make_change_log_df, records, rows, table

ALL_TYPES = TableSpec.plain(
    "every_type",
    id="bigint",
    text="string",
    small="smallint",
    money="decimal(10,2)",
    day="date",
    instant="timestamp",
    clock="timestamp_ntz",
    flag="boolean",
)
SENSITIVE_FIELDS = ("salary", "pin")


def make_images_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "image string")


def random_image(rng, depth=0):
    def random_whitespace():
        return rng.choice(["", "", "", " ", "\n\t"])

    def random_value():
        scalars = [
            "null",
            "true",
            "12.50",
            "7.00",
            "7",
            "-0.0",
            "1E3",
            "25e-4",
            "123456789012345678901234.500",
            "100",
        ]
        strings = [
            json.dumps(text)
            for text in ("", "null", 'a,"salary":1', "x,", "}{][", "\\", "é\n", "12.50")
        ]
        if depth < 2 and rng.random() < 0.15:
            return rng.choice(["%s", "[%s, 1]"]) % random_image(rng, depth + 1)
        return rng.choice(scalars + strings)

    keys = rng.sample(
        ['"salary"', rng.choice(['"pin"', '"p\\u0069n"']), '"Salary"', '"a:b"', '"x"'],
        rng.randrange(5),
    )
    members = ",".join(
        f"{random_whitespace()}{key}{random_whitespace()}:{random_whitespace()}{random_value()}{random_whitespace()}"
        for key in keys
    )
    return (
        f"{random_whitespace()}{{{members}{random_whitespace()}}}{random_whitespace()}"
    )


def test_is_json_object_accepts_only_single_well_formed_object(spark):
    valid = [
        "{}",
        '{"a":1}',
        ' \n{"a":{"b":[1]}}\t',
        '{"a":"}"}',
        '{"a":1,"a":2}',
        '{"_end":[1]}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"a":1',
        '{"a":"}',
        "{'a':1}",
        '{"a":1,}',
    ]
    invalid += ['{"a":NaN}', '{"a":01}', '{"a":"\\x"}', '{"a":"\n"}', '{"a":[1}']
    invalid += ["{}" + trailing for trailing in ("{}", ",{}", "]", " x")]
    results = rows(
        make_images_df(spark, valid + invalid).select(is_json_object(F.col("image")))
    )
    assert results == [(True,)] * len(valid) + [(False,)] * len(invalid)


def test_row_image_round_trips(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    original_rows = [
        (
            1,
            'q"\\\r\n\x01🙂',
            -3,
            Decimal("1.50"),
            date(1500, 1, 1),
            timestamp.replace(tzinfo=timezone.utc),
            timestamp,
            True,
        ),
        (-(2**63), "", None, None, None, None, None, None),
    ]
    images_df = (
        table(spark, ALL_TYPES, original_rows)
        .rows.select("id", row_image(ALL_TYPES))
        .toDF("row_id", "new_data")
    )
    assert rows(parse_new_rows(images_df, ALL_TYPES)) == original_rows


def test_unparseable_fields_become_null_without_affecting_other_fields(spark):
    image = '{"id":9,"small":70000,"money":1e12,"day":"123","instant":5,"clock":"soon","flag":[1],"text":"kept"}'
    parsed_df = parse_new_rows(
        create_literal_df(spark, [(1, image)], "row_id bigint, new_data string"),
        ALL_TYPES,
    )
    assert rows(parsed_df) == [(1, "kept", None, None, None, None, None, None)]


def test_malformed_numbers_and_timestamps_parse_as_null(spark):
    malformed_images = [
        '{"money":"1,5","day":2025,"instant":"2025","clock":2025}',
        '{"money":true,"clock":"2025-06"}',
    ]
    high_precision_image = '{"money":0.00499999999999999999999}'
    entries_df = create_literal_df(
        spark,
        enumerate([*malformed_images, high_precision_image]),
        "row_id bigint, new_data string",
    )
    assert [set(row[1:]) for row in rows(parse_new_rows(entries_df, ALL_TYPES))] == [
        {None},
        {None},
        {None, Decimal(0)},
    ]


def test_duplicate_json_keys_use_last_value(spark):
    image = '{"text":"first","small":1e00002,"text":"last"}'
    log_df = make_change_log_df(
        spark,
        [
            make_log_entry(
                1, "UPDATE", 1, image, '{"text":"last","text":"first","small":100}'
            )
        ],
    )
    assert rows(log_df.select(get_field_text(F.col("new_data"), "text"))) == [("last",)]
    assert rows(parse_new_rows(log_df, ALL_TYPES).select("text")) == [("last",)]
    assert rows(
        get_column_changes(log_df).select("column_name", "old_value", "new_value")
    ) == [("text", "first", "last")]


def test_has_field_detects_null_fields_and_ignores_nested_fields(spark):
    image_col = F.col("image")
    images_df = make_images_df(spark, ['{"a":null}', '{"b":{"a":"x"}}', '{"a":"null"}'])
    result_df = images_df.select(
        has_field(image_col, "a"), get_field_text(image_col, "a")
    )
    assert rows(result_df) == [(True, None), (False, None), (True, "null")]


def test_column_changes_ignore_json_formatting_differences(spark):
    rng = random.Random(2)
    updates = [
        make_log_entry(seq, "UPDATE", 1, random_image(rng), random_image(rng))
        for seq in range(400)
    ]
    ignored_entries = [
        make_log_entry(500, "UPDATE", 1, '{"a":1', {"a": 2}),
        make_log_entry(501, "INSERT", 1, {"a": 1}, {"a": 2}),
    ]
    log_df = make_change_log_df(spark, updates + updates[:9] + ignored_entries)
    assert sorted(rows(get_column_changes(log_df)), key=str) == sorted(
        brute_force.compute_column_changes(records(log_df)), key=str
    )
