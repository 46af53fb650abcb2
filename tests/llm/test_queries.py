"""Tests that compare the full-table queries with their reference SQL."""

import pytest

from tablewarden.llm import queries, queries_sql
from tests.helpers import assert_same_table, sql

QUERY_SQL_PAIRS = [
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGE_REPORT),
    (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS),
    (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(query(spark, sample_dir).toArrow(), sql(sample_dir, statement))
