"""DuckDB reference queries defining the expected output of the access control reports."""

from tablewarden.plans.common_sql import AUDITED, ENTRIES, field, live

_GRANTS = """(
    SELECT role, table_name, unnest(privileges) AS privilege
    FROM (
        SELECT role, unnest(table_names) AS table_name, privileges
        FROM (VALUES
            ('admin', ['employees', 'customers', 'transactions', 'user_accounts', 'login_attempts'],
                ['SELECT', 'INSERT', 'UPDATE', 'DELETE']),
            ('hr_manager', ['employees'], ['SELECT', 'INSERT', 'UPDATE', 'DELETE']),
            ('finance_analyst', ['transactions'], ['SELECT', 'INSERT', 'UPDATE']),
            ('finance_analyst', ['customers'], ['SELECT']),
            ('customer_service', ['customers'], ['SELECT', 'INSERT', 'UPDATE']),
            ('customer_service', ['transactions'], ['SELECT']),
            ('readonly_user', ['employees', 'customers', 'transactions'], ['SELECT']),
            ('app_service', ['user_accounts'], ['SELECT']),
            ('app_service', ['login_attempts'], ['INSERT'])
        ) granted(role, table_names, privileges)
    )
)"""

EMPLOYEES_PUBLIC = "SELECT * EXCLUDE (salary) FROM employees"

ROW_POLICY_READ = """
WITH staff AS (SELECT *, first_name || ' ' || last_name AS full_name FROM employees)
SELECT 1 AS session_no, employee_id, 'admin' AS role, full_name, department, job_title FROM staff
UNION ALL
SELECT 2, employee_id, 'hr_manager', full_name, department, job_title FROM staff
UNION ALL
SELECT 3, employee_id, 'readonly_user', full_name, department, job_title FROM staff WHERE department = 'Finance'
"""

WRITE_POLICY_CHECK = f"""
SELECT seq, row_id, changed_by, {field("new_data", "department")} AS department,
       changed_by IN ('admin', 'hr_manager') AS passes,
       changed_by = 'admin' OR (changed_by = 'hr_manager' AND department IS NOT DISTINCT FROM 'Finance')
           AS passes_narrowed
FROM {ENTRIES} WHERE table_name = 'employees' AND operation IN ('INSERT', 'UPDATE')
"""

AUTHORIZE_REQUESTS = f"""
SELECT seq, changed_by, e.table_name, operation, role IS NOT NULL AS allowed,
       (e.table_name, operation) = ('customers', 'INSERT')
           OR allowed AND (changed_by, e.table_name) <> ('customer_service', 'customers')
                      AND (changed_by, e.table_name, operation) <> ('admin', 'transactions', 'DELETE') AS allowed_after
FROM {ENTRIES} e LEFT JOIN {_GRANTS} g ON role = changed_by AND g.table_name = e.table_name AND privilege = operation
WHERE e.table_name IN {AUDITED}
"""

GRANT_SUMMARY = f"""
WITH counted AS (
    SELECT role, g.table_name, privilege, count(seq) AS entries
    FROM {_GRANTS} g
    LEFT JOIN {ENTRIES} e ON role = changed_by AND g.table_name = e.table_name AND privilege = operation
    GROUP BY ALL
)
SELECT role, table_name, string_agg(privilege, ', ' ORDER BY privilege) AS privileges,
       string_agg(privilege, ', ' ORDER BY privilege) FILTER (entries > 0) AS used, CAST(sum(entries) AS BIGINT) AS uses
FROM counted GROUP BY ALL
"""

READS_UNDER_GRANTS = f"""
WITH objects(object_name, readers) AS (VALUES
         ('employees', ['admin', 'hr_manager', 'readonly_user']),
         ('customers', ['admin', 'finance_analyst', 'customer_service', 'readonly_user']),
         ('transactions', ['admin', 'finance_analyst', 'customer_service', 'readonly_user']),
         ('user_accounts', ['admin', 'app_service']),
         ('login_attempts', ['admin']),
         ('audit_log', ['admin', 'hr_manager']),
         ('employees_public', ['finance_analyst', 'customer_service', 'readonly_user'])),
     asked AS (
         SELECT role, object_name, list_contains(readers, role) AS granted
         FROM objects, (SELECT DISTINCT unnest(readers) AS role FROM objects)),
     stored(object_name, row_id, secret, other_department) AS (
         SELECT 'employees', employee_id, salary, department IS DISTINCT FROM 'Finance' FROM {live("employees")}
         UNION SELECT 'employees_public', employee_id, NULL, false FROM {live("employees")}
         UNION SELECT 'customers', customer_id, credit_card, false FROM {live("customers")}
         UNION SELECT 'transactions', transaction_id, NULL, false FROM {live("transactions")}
         UNION SELECT 'user_accounts', account_id, NULL, false FROM {live("user_accounts")}
         UNION SELECT 'login_attempts', attempt_id, NULL, false FROM login_attempts
         UNION SELECT 'audit_log', seq, NULL, false FROM change_log WHERE table_name IN {AUDITED})
SELECT role, object_name, row_id, 'allowed' AS outcome,
       if(role IN ('admin', 'hr_manager', 'finance_analyst'), secret, NULL) AS decrypted
FROM asked JOIN stored USING (object_name) WHERE granted AND NOT (other_department AND role = 'readonly_user')
UNION ALL SELECT role, object_name, NULL, 'denied', NULL FROM asked WHERE NOT granted
"""
