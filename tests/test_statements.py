"""Tests for audited statements and foreign key traversal."""

import pytest
from pyspark.sql import functions as F
from tablewarden.operators.lineage import (
    extract_consistent_subset,
    find_descendants,
    build_key_map,
    rekey,
)
from tablewarden.operators.validation import find_orphan_rows
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.extracts import read_database
from tests.helpers import row_multiset, column, make_pet_shop_db, rows, table


def test_multi_path_purge_lists_each_row_once_and_creates_no_orphans(spark, odd_dir):
    db = read_database(spark, odd_dir, HOSPITAL_TABLES)
    descendants = find_descendants(db, db["departments"].where(F.col("id") == 1))
    assert set(
        row_multiset(descendants.members.select("table_name", "row_id")).values()
    ) == {1}
    remaining_db = db.with_tables(*(descendants.excluded(name) for name in db.names))
    assert row_multiset(find_orphan_rows(remaining_db)) < row_multiset(
        find_orphan_rows(db)
    )


def test_subset_includes_parents_and_cascading_children(spark):
    subset = extract_consistent_subset(
        make_pet_shop_db(spark), {"pets": F.col("kind").isin("cat", "fish")}
    )
    assert {t.name: column(t.rows, "id") for t in subset} == {
        "owners": [1],
        "pets": [10, 13],
        "meals": [100],
    }


def test_rekey_propagates_new_keys_to_child_tables(spark):
    db = make_pet_shop_db(spark)
    rekeyed_db = rekey(db, "pets", build_key_map(db["pets"], ["kind"]))
    pets_df = rekeyed_db["pets"].rows.select("id", "kind")
    assert sorted(rows(pets_df)) == [(1, "cat"), (2, "dog"), (3, "fish"), (4, None)]
    assert dict(rows(rekeyed_db["meals"].rows.select("id", "pet_id"))) == {
        100: 1,
        101: 4,
        102: None,
    }
