"""Directory listings and lookups for company employees and user accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.images import get_field_text, is_json_object
from tablewarden.functions.logic import all_not_null
from tablewarden.functions.members import may_have_field
from tablewarden.functions.text import normalize_email
from tablewarden.operators.combine import union_all
from tablewarden.operators.ordered import get_page
from tablewarden.schema.company import EMPLOYEES, LOGIN_ATTEMPTS, USER_ACCOUNTS
from tablewarden.schema.hospital import DOCTORS
from tablewarden.sources.extracts import read_database, read_log, read_table


def staff_directory_page(
    spark: SparkSession, data_dir: str, *, skip: int = 20, size: int = 25
) -> DataFrame:
    """Return one page of the staff list, ordered by hire date (descending, nulls first) and then department.

    ``employee_id`` breaks all ties, so consecutive pages neither overlap nor skip rows.
    """
    staff = read_table(spark, data_dir, EMPLOYEES).rows.select(
        "employee_id", "last_name", "department", "hire_date"
    )
    sort_order = [
        F.desc_nulls_first("hire_date"),
        F.asc_nulls_last("department"),
        F.asc("employee_id"),
    ]
    return get_page(staff, sort_order, size, skip)


def email_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized email addresses found in any table or change log after-image."""
    image = F.col("new_data")
    log_entries = read_log(spark, data_dir).where(
        may_have_field(image, "email") & is_json_object(image)
    )
    table_emails = [
        table.rows.select("email")
        for table in read_database(spark, data_dir, (EMPLOYEES, USER_ACCOUNTS, DOCTORS))
    ]
    emails = union_all(
        [
            *table_emails,
            log_entries.select(get_field_text(image, "email").alias("email")),
        ]
    )
    return (
        emails.select(normalize_email("email").alias("email"))
        .where(F.col("email") != "")
        .distinct()
    )


def role_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts per role as one string, e.g. ``admin:3, user:40``, or no rows if no account has a role."""
    role_counts = (
        read_table(spark, data_dir, USER_ACCOUNTS)
        .rows.where(all_not_null("role"))
        .groupBy("role")
        .count()
    )
    roster = F.expr(
        "listagg(concat(role, ':', `count`), ', ') WITHIN GROUP (ORDER BY role)"
    )
    return role_counts.agg(
        roster.alias("roster"), F.sum("count").alias("accounts")
    ).where(F.col("accounts") > 0)


def account_lookup_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct username from the login attempts in the accounts table.

    The submitted text is only used as a join key and never interpolated into SQL, so it is safe from injection.
    """
    attempted_usernames = (
        read_table(spark, data_dir, LOGIN_ATTEMPTS).rows.select("username").distinct()
    )
    accounts = (
        read_table(spark, data_dir, USER_ACCOUNTS)
        .rows.groupBy("username")
        .agg(F.count(F.lit(1)).alias("account_count"), F.max("role").alias("max_role"))
    )
    return attempted_usernames.join(accounts, "username", "left").fillna(
        {"account_count": 0}
    )
