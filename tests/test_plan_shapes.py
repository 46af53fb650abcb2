"""Tests for physical plan properties that determine whether jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tablewarden.operators.catalog import BackupCatalog
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.diff import diff_tables
from tablewarden.operators.protection import repartition_for_hashing
from tablewarden.operators.replay import apply_changes
from tablewarden.operators.screening import validate_writes
from tablewarden.plans import attacks, directories, hospital_reports, quality
from tablewarden.schema import Database
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.session import task_count
from tablewarden.sources.backups import Backup
from tablewarden.sources.extracts import read_log
from tablewarden.workspace import materialize
from tests.helpers import (
    OWNERS,
    T0,
    make_log_entry,
    get_executed_plan,
    make_change_log_df,
    rows,
    table,
)


@pytest.fixture
def large_cluster(spark):
    """Return a session with auto-broadcast off and low AQE thresholds, so small inputs get large-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_handles_skew_between_aggregations_on_join_key(large_cluster, how):
    facts_df = large_cluster.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup_df = (
        facts_df.where("id < 50000").groupBy("key").agg(F.min("id").alias("first"))
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").sum(*joined_df.columns)
    rows(aggregated_df)
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize(
    "job",
    [
        attacks.suspicious_login_history,
        attacks.success_after_failures,
        hospital_reports.active_stays,
        hospital_reports.bed_double_bookings,
        quality.check_foreign_keys,
        directories.email_directory,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    large_cluster, odd_dir, job
):
    plan = get_executed_plan(job(large_cluster, odd_dir))
    assert re.findall(r"Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan) == []


def test_repartition_for_hashing_uses_all_cores_after_shuffle_on_same_key(spark):
    repartitioned_df = repartition_for_hashing(
        spark.range(1000).select((F.col("id") % 900).alias("key")).distinct(), "key"
    )
    assert materialize(
        repartitioned_df.select(F.spark_partition_id().alias("task"))
    ).distinct().count() == task_count(spark)


def test_multi_table_validation_scans_log_once_without_shuffle(spark, odd_dir):
    plan = get_executed_plan(validate_writes(read_log(spark, odd_dir), HOSPITAL_TABLES))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("from_json(StructField(id"),
    ) == (1, 0, 8)


def test_diff_of_snapshots_from_same_catalog_backup_shuffles_only_changes(
    spark, folder
):
    owners = table(
        spark, OWNERS, [(owner_id, f"{owner_id}@x") for owner_id in range(100)]
    )
    catalog_root = folder / "it's a catalog"
    base_table = Backup.open(
        catalog_root
        / BackupCatalog(catalog_root).take(Database([owners]), "full", T0).name
    ).table("owners")
    old_table = apply_changes(
        base_table,
        make_change_log_df(spark, [make_log_entry(1, "UPDATE", 5, {"email": None})]),
    )
    new_table = apply_changes(
        base_table,
        make_change_log_df(
            spark,
            [
                make_log_entry(2, "DELETE", 6),
                make_log_entry(3, "INSERT", 100, {"email": "n@x"}),
            ],
        ),
    )
    diff_df = diff_tables(old_table, new_table).select("row_id", "operation")
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(diff_df)
    assert sorted(rows(diff_df)) == [(5, "UPDATE"), (6, "DELETE"), (100, "INSERT")]
