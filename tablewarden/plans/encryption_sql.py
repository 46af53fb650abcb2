"""DuckDB reference queries for the encryption jobs."""

from tablewarden.plans.common_sql import live

# Expected plaintext of the stored ciphertexts.
SENSITIVE_VALUES = f"""
WITH customers AS {live("customers")}
SELECT 'employees' AS table_name, employee_id AS row_id, 'salary' AS column_name, salary AS decrypted FROM employees
UNION ALL SELECT 'customers', customer_id, 'credit_card', credit_card FROM customers
UNION ALL SELECT 'customers', customer_id, 'national_id', national_id FROM customers
"""

DECRYPT_BY_ROLE = """
SELECT unnest(['admin', 'hr_manager', 'finance_analyst']) AS role, employee_id,
       first_name || ' ' || last_name AS full_name, salary, 'allowed' AS outcome
FROM employees
UNION ALL
SELECT unnest(['customer_service', 'readonly_user', 'app_service']), NULL, NULL, NULL, 'denied'
"""

SALARY_RAISE = r"""
WITH judged AS (
    SELECT employee_id, salary,
           CASE WHEN department IS DISTINCT FROM 'Finance' THEN 'untouched'
                WHEN regexp_full_match(trim(salary, ' '), '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'raised'
                ELSE 'not_a_number' END AS outcome
    FROM employees
)
SELECT employee_id, salary AS old_salary,
       CASE WHEN outcome = 'raised' THEN CAST(round(CAST(salary AS DECIMAL(20, 2)) * 1.10, 2) AS VARCHAR)
            ELSE salary END AS new_salary,
       outcome
FROM judged
"""

WEAK_PASSWORD_AUDIT = """
SELECT account_id, username, role, count(*) OVER (PARTITION BY initial_password) - 1 AS shared_with,
       length(initial_password) < 12 AS too_short,
       coalesce(contains(lower(initial_password), lower(nullif(username, ''))), false) AS contains_username
FROM user_accounts WHERE initial_password IS NOT NULL
QUALIFY shared_with > 0 OR too_short OR contains_username
"""
