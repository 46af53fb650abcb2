"""Tests for constraints, loading and write validation on a test-only schema. The invalid rows are synthetic."""

from pyspark.sql import functions as F

from tablewarden.operators.access import ALL_PRIVILEGES, AccessRules, Grants, RowPolicy
from tablewarden.operators.census import count_table_rows, reconcile_row_counts
from tablewarden.operators.screening import BatchValidationResult, validate_writes
from tablewarden.operators.validation import orphans, find_violations
from tablewarden.schema import Database
from tablewarden.schema.company import TRANSACTIONS
from tests.helpers import (
    MEALS,
    OWNERS,
    PETS,
    column,
    make_log_entry,
    make_change_log_df,
    make_pet_shop_db,
    rows,
    table,
)


def make_dirty_pet_shop_db(spark):
    return Database(
        [
            table(
                spark,
                MEALS,
                [
                    (100, 10, 5),
                    (100, 10, 5),
                    (101, 11, 0),
                    (101, 11, 0),
                    (102, 12, None),
                ],
                True,
            ),
            table(
                spark,
                PETS,
                [(10, 1, "cat"), (11, 2, "dog"), (12, None, None), (13, 9, "eel")],
            ),
            table(
                spark,
                OWNERS,
                [(1, "🙂" * 12), (2, "🙂" * 12), (3, None), (4, None), (5, "x" * 13)],
            ),
        ]
    )


def test_violations_report_rule_name_and_skip_first_occurrence_of_duplicate(spark):
    violations_df = find_violations(make_dirty_pet_shop_db(spark), "owners").drop(
        "table_name"
    )
    assert sorted(rows(violations_df)) == [
        (2, "unique:email"),
        (3, "not_null:email"),
        (4, "not_null:email"),
        (5, "length:email"),
    ]


def test_null_foreign_key_is_orphan_only_with_include_null(spark):
    db = make_dirty_pet_shop_db(spark)
    (foreign_key,) = PETS.foreign_keys
    assert column(orphans(db, foreign_key).rows, "id") == [13]
    assert column(orphans(db, foreign_key, include_null=True).rows, "id") == [12, 13]


def test_row_counts_distinguish_empty_from_missing_tables(spark):
    db = make_pet_shop_db(spark)
    partial_tables = [db["owners"], db["pets"].where(F.lit(False))]
    assert sorted(rows(count_table_rows(all=db, some=partial_tables))) == [
        ("meals", 4, None),
        ("owners", 3, 3),
        ("pets", 4, 0),
    ]
    assert column(
        reconcile_row_counts(db, partial_tables).where("matches"), "table_name"
    ) == ["owners"]


def test_write_validation_stops_at_first_failure_category(spark):
    grants = Grants().grant(
        ALL_PRIVILEGES, on=["owners", "transactions"], to=["app", "unlisted"]
    )
    policies = (
        RowPolicy("owners", "app", writes=lambda _: F.col("email").endswith("@x")),
    )
    log = [
        make_log_entry(1, "INSERT", 1, {"email": " A@X "}),
        make_log_entry(2, "INSERT", 2, '{"email":', by="stranger"),
        make_log_entry(3, "UPDATE", 3, '{"email":'),
        make_log_entry(4, "UPDATE", 4, {}),
        make_log_entry(5, "INSERT", 5, {"email": "a@x"}, by="unlisted"),
        make_log_entry(6, "DELETE", 6),
        make_log_entry(
            7,
            "INSERT",
            7,
            '{"amount":99999999.995,"type":"gift"}',
            table_name="transactions",
        ),
        make_log_entry(8, "DELETE", 8, table_name="pets"),
    ]
    validated_df = validate_writes(
        make_change_log_df(spark, log),
        [OWNERS, TRANSACTIONS],
        AccessRules(grants, policies),
    )
    assert dict(rows(validated_df.select("seq", "problems"))) == {
        1: None,
        2: "denied",
        3: "unusable",
        4: "policy; not_null:email",
        5: "policy",
        6: None,
        7: "overflow:amount; check:type",
    }
    assert column(validated_df.where("seq = 1"), "cleaned_data") == [
        '{"id":1,"email":"a@x"}'
    ]


def test_one_invalid_write_rejects_entire_batch(spark):
    log = make_change_log_df(
        spark,
        [
            make_log_entry(1, "DELETE", 1, batch=7),
            make_log_entry(2, "INSERT", 2, {}, batch=7),
            make_log_entry(3, "DELETE", 3),
        ],
    )
    validation_result = BatchValidationResult.of(validate_writes(log, [OWNERS]))
    assert column(validation_result.accepted(log), "seq") == [3]
    rejected_df = validation_result.refused(log).rows.select("seq", "problems")
    assert sorted(rows(rejected_df)) == [(1, "cancelled"), (2, "not_null:email")]
