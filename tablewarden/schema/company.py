"""Company database schema: employees, customers, payments and logins."""

from tablewarden.schema.spec import (
    ColumnSpec,
    TableSpec,
    choice_column,
    key_column,
    foreign_key_column,
    text_column,
)
from tablewarden.schema.view import View

# Allowed values for transactions.type.
TRANSACTION_TYPES = (
    "payment",
    "refund",
    "chargeback",
    "subscription",
    "failed_payment",
)

_EMAIL = text_column("email", 100, required=True, unique=True, cleaning="email")

EMPLOYEES = TableSpec(
    "employees",
    (
        key_column("employee_id"),
        text_column("first_name", 50, required=True),
        text_column("last_name", 50, required=True),
        _EMAIL,
        text_column("department", 50),
        text_column("job_title", 100),
        text_column("salary", protection="encrypt"),
        ColumnSpec("hire_date", "date", cleaning="today_if_null"),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        key_column("customer_id"),
        text_column("first_name", 50, required=True),
        text_column("last_name", 50, required=True),
        _EMAIL,
        text_column("city", 50),
        text_column("credit_card", protection="encrypt"),
        text_column("national_id", protection="encrypt"),
    ),
)

USER_ACCOUNTS = TableSpec(
    "user_accounts",
    (
        key_column("account_id"),
        text_column("username", 50, required=True, unique=True),
        _EMAIL,
        text_column("initial_password", required=True, protection="hash"),
        text_column("role", 20, default="user"),
    ),
)

TRANSACTIONS = TableSpec(
    "transactions",
    (
        key_column("transaction_id"),
        foreign_key_column("customer_id", "customers", required=False),
        ColumnSpec("amount", "decimal(10,2)", required=True, check="amount > 0"),
        choice_column("type", 20, TRANSACTION_TYPES),
        text_column("description"),
        ColumnSpec("created_at", "timestamp_ntz", default_now=True),
    ),
)

LOGIN_ATTEMPTS = TableSpec(
    "login_attempts",
    (
        key_column("attempt_id"),
        text_column("username", 50),
        text_column("ip_address"),
        ColumnSpec("success", "boolean"),
        ColumnSpec("attempted_at", "timestamp_ntz", default_now=True),
        text_column("offered_password", protection="drop"),
    ),
)

# The login attempt columns that are safe to persist.
LOGIN_LOG = LOGIN_ATTEMPTS.without("offered_password")

# Every write to these tables is recorded in the change log.
AUDITED_TABLES = (EMPLOYEES, CUSTOMERS, USER_ACCOUNTS, TRANSACTIONS)
COMPANY_TABLES = (*AUDITED_TABLES, LOGIN_ATTEMPTS)

# Use an allowlist so that new employee columns stay private until they are added here.
PUBLIC_EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "job_title",
    "hire_date",
)
COMPANY_VIEWS = {
    "employees_public": View(
        f"SELECT {', '.join(PUBLIC_EMPLOYEE_COLUMNS)} FROM {{employees}}"
    )
}
