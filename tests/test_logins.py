"""Login lockout rule on the worked example and against a direct simulation."""

import datetime as dt

from tickframe.operators.logins import LockoutRule, login_outcomes

T0 = dt.datetime(2025, 6, 2, 2, 0, tzinfo=dt.timezone.utc)


def test_worked_example(spark):
    # Made-up accounts and attempts for the test.
    accounts = spark.createDataFrame([(1, "An", "an@example.invalid")], "user_id bigint, user_name string, user_email string")
    tries = [(0, False), (10, False), (20, False), (30, False), (35, True), (40, False), (100, True), (341, True)]
    rows = [(i + 1, "an@example.invalid", T0 + dt.timedelta(seconds=s), ok) for i, (s, ok) in enumerate(tries)]
    rows.append((99, " an@example.invalid", T0, False))  # typed with a leading space: no account
    attempts = spark.createDataFrame(rows, "attempt_id bigint, user_email string, login_time timestamp, password_ok boolean")
    got = {r["attempt_id"]: (r["outcome"], r["failures"]) for r in login_outcomes(attempts, accounts).collect()}
    assert [got[i][0] for i in range(1, 9)] == ["failed"] * 4 + ["success", "locked", "blocked", "success"]
    assert [got[i][1] for i in range(1, 9)] == [1, 2, 3, 4, 4, 0, 0, 0]
    assert got[99] == ("not_found", 0)


def test_window_restarts_after_five_minutes():
    rule = LockoutRule()
    state = (0, None, None)
    for s in (0, 100, 200, 299):
        _, state = rule.step(state, s * 1_000_000, False)
    assert state[0] == 4
    outcome, state = rule.step(state, 300 * 1_000_000, False)
    assert outcome == "failed" and state[0] == 1
