"""Tests for encryption, password hashing, grants and row-level policies. Keys and passwords are dummy values."""

import inspect

import pytest
from pyspark.sql import functions as F

from tablewarden.cli import discover_jobs
from tablewarden.errors import AccessDeniedError
from tablewarden.operators.access import (
    ALL_PRIVILEGES,
    PUBLIC,
    AccessRules,
    Grants,
    RowPolicy,
    Session,
)
from tablewarden.plans.defaults import resolve_encryption_key
from tablewarden.sources.literals import create_literal_df
from tablewarden.workspace import materialize
from tests.helpers import OWNERS, column, make_pet_shop_db, rows, table

OLD_KEY, NEW_KEY = b"o" * 32, b"n" * 32
VALUES = [None, "", " 007 ", "same", "same", "ğ🙂" * 100]


@pytest.fixture
def plain(spark):
    return table(spark, OWNERS, list(enumerate(VALUES)))


def test_encryption_key_is_required_when_writing_output():
    with pytest.raises(ValueError):
        resolve_encryption_key(None, "somewhere")
    assert resolve_encryption_key(None, None) != resolve_encryption_key(None, None)


def test_revoke_from_role_preserves_public_grants(spark):
    grants = (
        Grants().grant(ALL_PRIVILEGES, "pets", "vet").grant("SELECT", "pets", PUBLIC)
    )
    grants = grants.revoke(["SELECT", "DELETE"], "pets", "vet")
    expected = {
        ("vet", "SELECT", "pets"): True,
        ("vet", "UPDATE", "pets"): True,
        ("vet", "DELETE", "pets"): False,
        ("Vet", "UPDATE", "pets"): False,
        ("anyone", "SELECT", "pets"): True,
        ("vet", "SELECT", "owners"): False,
        ("vet", None, "pets"): False,
    }
    requests_df = create_literal_df(
        spark, expected, "role string, privilege string, object string"
    )
    result_df = requests_df.withColumn(
        "allowed", grants.permits(*map(F.col, requests_df.columns))
    )
    assert {row[:3]: row[3] for row in rows(result_df)} == expected
    assert {request: grants.allows(*request) for request in expected} == expected


def test_row_policies_are_additive_and_unset_setting_matches_no_rows(spark):
    policies = (
        RowPolicy(
            "pets",
            "vet",
            reads=lambda session: F.col("kind") == session.setting("kind"),
        ),
        RowPolicy("pets", "vet", reads=lambda _: F.col("owner_id").isNull()),
    )

    def get_visible_ids(session):
        row_filter = AccessRules(Grants(), policies).readable("pets", session)
        return column(make_pet_shop_db(spark)["pets"].rows.where(row_filter), "id")

    assert get_visible_ids(Session("vet", {"kind": "dog"})) == [11, 13]
    assert get_visible_ids(Session("vet")) == [13]
    assert get_visible_ids(Session("clerk", {"kind": "dog"})) == []
    with pytest.raises(AccessDeniedError):
        Session("vet").setting("kind", required=True)
