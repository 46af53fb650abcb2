"""Helpers for building test inputs and comparing results."""

import json
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tablewarden.schema import ColumnSpec, Database, Table, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.schema.spec import key_column, foreign_key_column, text_column
from tablewarden.sources.literals import create_literal_df

T0 = datetime(2025, 6, 2, 12)

# A three-table test schema, independent of the built-in schemas.
OWNERS = TableSpec(
    "owners",
    (
        key_column("id"),
        text_column("email", 12, required=True, unique=True, cleaning="email"),
    ),
)
PETS = TableSpec(
    "pets",
    (
        key_column("id"),
        foreign_key_column("owner_id", "owners", required=False),
        text_column("kind", default="cat"),
    ),
)
MEALS = TableSpec(
    "meals",
    (
        key_column("id"),
        foreign_key_column("pet_id", "pets", cascade=True),
        ColumnSpec("grams", "int", check="grams > 0"),
    ),
)


def at_minute(minutes):
    return T0 + timedelta(minutes=minutes)


def table(spark, spec, data, has_copies=False):
    return Table(spec, create_literal_df(spark, data, spec.ddl), has_copies)


def make_pet_shop_db(spark):
    return Database(
        [
            table(spark, OWNERS, [(1, "a@x"), (2, "b@x"), (3, "c@x")]),
            table(
                spark,
                PETS,
                [(10, 1, "cat"), (11, 1, "dog"), (12, 2, None), (13, None, "fish")],
            ),
            table(
                spark,
                MEALS,
                [(100, 10, 50), (100, 10, 50), (101, 12, 70), (102, 99, 5)],
                has_copies=True,
            ),
        ]
    )


def make_log_entry(
    seq,
    operation,
    row_id,
    new=None,
    old=None,
    *,
    table_name="owners",
    batch=None,
    by="app",
    at=None
):
    """Build a change log entry. Row images may be dicts; the default batch ID and timestamp derive from ``seq``."""
    old, new = (
        json.dumps(image, separators=(",", ":")) if isinstance(image, dict) else image
        for image in (old, new)
    )
    return (
        seq,
        seq if batch is None else batch,
        table_name,
        operation,
        row_id,
        old,
        new,
        by,
        at or at_minute(seq),
    )


def make_change_log_df(spark, entries):
    return create_literal_df(spark, entries, CHANGE_LOG.ddl)


def rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _arrow_to_tuples(df.toArrow())


def row_multiset(df):
    return Counter(rows(df))


def records(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return sorted(df.select(name).toArrow()[name].to_pylist())


def sql(data_dir, query):
    """Run a DuckDB query against an extract and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return _arrow_to_tuples(sql(data_dir, query))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert [_normalize_arrow_type(field) for field in actual.schema] == [
        _normalize_arrow_type(field) for field in expected.schema
    ]
    assert Counter(_arrow_to_tuples(actual)) == Counter(_arrow_to_tuples(expected))


def read_folder_as_text(folder):
    """Read all files under a folder into one string, decoding Parquet, so tests can check for leaked values."""
    paths = (
        Path(parent) / name for parent, _, names in os.walk(folder) for name in names
    )
    return "\n".join(
        (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text("latin-1")
        )
        for path in paths
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield a Counter that is populated on exit with the number of rows read and shuffled by the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark may not retain stage info for skipped stages.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def _normalize_arrow_type(field):
    return "timestamp with zone" if getattr(field.type, "tz", None) else str(field.type)


def _arrow_to_tuples(arrow_table):
    columns = (values.to_pylist() for values in arrow_table.columns)
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*columns)
    ]
