"""DuckDB reference queries for the exact and approximate attack reports."""

from tablewarden.plans.common_sql import ATTEMPTS

_FAILURES = f"(SELECT * FROM {ATTEMPTS} WHERE NOT success)"

INJECTION_PROBE_REPORT = f"""
WITH folded AS (SELECT *, translate(username, 'INORU', 'inoru') AS name FROM {ATTEMPTS})
SELECT ip_address, count(*) AS probes, count(DISTINCT username) AS variants,
       min(attempted_at) AS first_seen, max(attempted_at) AS last_seen
FROM folded
WHERE NOT starts_with(ip_address, '192.0.2.') AND contains(name, '''')
  AND (contains(name, ' or ') OR contains(name, 'union') OR contains(name, '--')
       OR contains(name, '/*') OR contains(name, ';'))
GROUP BY ip_address
"""

SUSPICIOUS_LOGIN_HISTORY = f"""
SELECT attempt_id, username, ip_address, attempted_at,
       count(*) OVER recent AS attempt_count, min(attempted_at) OVER recent AS first_attempt
FROM {_FAILURES} WHERE attempted_at IS NOT NULL
WINDOW recent AS (
    PARTITION BY username, ip_address ORDER BY attempted_at RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW
)
QUALIFY attempt_count >= 3
"""

SUCCESS_AFTER_FAILURES = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (NOT success) OVER (
        PARTITION BY username ORDER BY epoch_us(attempted_at) RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING
    ) AS failures
    FROM {ATTEMPTS} WHERE username IS NOT NULL AND attempted_at IS NOT NULL
), accounts AS (
    SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY username ORDER BY account_id) = 1
)
SELECT attempt_id, username, ip_address, attempted_at, failures, role
FROM counted LEFT JOIN accounts USING (username) WHERE success AND failures >= 3
"""

ATTACK_CLUSTERS = f"""
WITH RECURSIVE targets AS (
    SELECT ip_address, username FROM {_FAILURES} WHERE ip_address IS NOT NULL AND username IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 3
), reached(ip_address, other) AS (
    SELECT ip_address, ip_address FROM targets
    UNION
    SELECT reached.ip_address, far.ip_address
    FROM reached JOIN targets near ON near.ip_address = other JOIN targets far ON far.username = near.username
), members AS (
    SELECT ip_address, min(other) AS cluster_ip FROM reached GROUP BY ip_address
), clusters AS (
    SELECT cluster_ip, count(DISTINCT ip_address) AS cluster_addresses, count(DISTINCT username) AS cluster_usernames
    FROM members JOIN targets USING (ip_address) GROUP BY cluster_ip
)
SELECT ip_address, cluster_ip, cluster_addresses, cluster_usernames FROM members JOIN clusters USING (cluster_ip)
"""

# Exact equivalents of the sketch-based estimates.
EXACT_SPRAY_SOURCES = f"""
SELECT ip_address, count(*) AS failures, count(DISTINCT username) AS usernames
FROM {_FAILURES} WHERE ip_address IS NOT NULL GROUP BY ip_address HAVING failures >= 10
"""

EXACT_FAILURES_PER_USERNAME = f"""
SELECT username, count(*) AS failures FROM {_FAILURES} WHERE username IS NOT NULL GROUP BY username
"""
