"""Login lockouts over the password login attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.logins import login_outcomes
from tickframe.session import use_utc
from tickframe.sources.tables import read_table


def login_lockouts(spark: SparkSession, root: str) -> DataFrame:
    """Each login attempt labelled, with five-minute lockouts after five wrong passwords."""
    use_utc(spark)
    return login_outcomes(read_table(spark, root, "login_attempts"), read_table(spark, root, "accounts"))


# Lockout outcomes by a recursion over each email's attempts in (login_time, attempt_id) order.
# State: failure count c, window start o and block start b, in epoch microseconds.
LOGIN_LOCKOUT_JOB_SQL = """
WITH RECURSIVE a AS (
  SELECT attempt_id, user_email, login_time, password_ok, epoch_us(login_time) AS t,
         user_email IN (SELECT user_email FROM accounts) AS known,
         row_number() OVER (PARTITION BY user_email ORDER BY login_time, attempt_id) AS rn
  FROM login_attempts
), step AS (
  SELECT a.*, s.c, s.o, s.b,
         a.known AND s.b IS NOT NULL AND a.t < s.b + 300000000 AS blocked_now,
         s.c = 0 OR s.o IS NULL OR a.t - s.o >= 300000000 AS restart
  FROM a, (SELECT 0 AS c, CAST(NULL AS BIGINT) AS o, CAST(NULL AS BIGINT) AS b) s WHERE a.rn = 1
), r AS (
  SELECT attempt_id, user_email, login_time, rn,
         CASE WHEN NOT known THEN 'not_found' WHEN blocked_now THEN 'blocked' WHEN password_ok THEN 'success'
              WHEN (CASE WHEN restart THEN 1 ELSE c + 1 END) >= 5 THEN 'locked' ELSE 'failed' END AS outcome,
         CASE WHEN NOT known OR blocked_now OR password_ok THEN c
              WHEN (CASE WHEN restart THEN 1 ELSE c + 1 END) >= 5 THEN 0 ELSE CASE WHEN restart THEN 1 ELSE c + 1 END END AS c,
         CASE WHEN NOT known OR blocked_now OR password_ok THEN o WHEN restart THEN t ELSE o END AS o,
         CASE WHEN NOT known OR blocked_now OR password_ok THEN b
              WHEN (CASE WHEN restart THEN 1 ELSE c + 1 END) >= 5 THEN t ELSE b END AS b
  FROM step
  UNION ALL
  SELECT a.attempt_id, a.user_email, a.login_time, a.rn,
         CASE WHEN NOT a.known THEN 'not_found'
              WHEN r.b IS NOT NULL AND a.t < r.b + 300000000 THEN 'blocked'
              WHEN a.password_ok THEN 'success'
              WHEN (CASE WHEN r.c = 0 OR r.o IS NULL OR a.t - r.o >= 300000000 THEN 1 ELSE r.c + 1 END) >= 5 THEN 'locked'
              ELSE 'failed' END,
         CASE WHEN NOT a.known OR (r.b IS NOT NULL AND a.t < r.b + 300000000) OR a.password_ok THEN r.c
              WHEN (CASE WHEN r.c = 0 OR r.o IS NULL OR a.t - r.o >= 300000000 THEN 1 ELSE r.c + 1 END) >= 5 THEN 0
              ELSE CASE WHEN r.c = 0 OR r.o IS NULL OR a.t - r.o >= 300000000 THEN 1 ELSE r.c + 1 END END,
         CASE WHEN NOT a.known OR (r.b IS NOT NULL AND a.t < r.b + 300000000) OR a.password_ok THEN r.o
              WHEN r.c = 0 OR r.o IS NULL OR a.t - r.o >= 300000000 THEN a.t ELSE r.o END,
         CASE WHEN NOT a.known OR (r.b IS NOT NULL AND a.t < r.b + 300000000) OR a.password_ok THEN r.b
              WHEN (CASE WHEN r.c = 0 OR r.o IS NULL OR a.t - r.o >= 300000000 THEN 1 ELSE r.c + 1 END) >= 5 THEN a.t
              ELSE r.b END
  FROM r JOIN a ON a.user_email = r.user_email AND a.rn = r.rn + 1
)
SELECT attempt_id, user_email, login_time, outcome,
       CAST(CASE WHEN outcome = 'not_found' THEN 0 ELSE c END AS INTEGER) AS failures
FROM r
"""
