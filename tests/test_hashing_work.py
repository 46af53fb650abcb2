"""Tests that expensive password hashing does not waste compute. Accounts, passwords and keys are synthetic."""

from pyspark.sql import functions as F
from tablewarden.operators.protection import hash_password_column
from tablewarden.schema.company import USER_ACCOUNTS
from tests.helpers import rows, table
from tests.odd_extract import write_table


def make_sparse_table(spark, spec, column_names, records):
    return table(
        spark,
        spec,
        [
            tuple(map(dict(zip(column_names, record)).get, spec.column_names))
            for record in records
        ],
    )


def test_hashing_task_count_is_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_cores + 1)
    account_rows = [
        (account_id, f"user{account_id}", "secret")
        for account_id in range(50 * num_cores)
    ]
    accounts = make_sparse_table(
        session,
        USER_ACCOUNTS,
        ["account_id", "username", "initial_password"],
        account_rows,
    )
    hashed_rows = rows(
        hash_password_column(accounts, cost=2).rows.select(
            F.spark_partition_id(), "password_hash"
        )
    )
    assert len({partition_id for partition_id, _ in hashed_rows}) == 2 * num_cores
    assert len({password_hash for _, password_hash in hashed_rows}) == len(account_rows)
