"""Login lockouts: five wrong passwords within five minutes block a user for five minutes.

``LockoutRule.step`` is the one state transition, used by the batch fold (``mapInPandas``
over attempts clustered by email and sorted by time) and by the streaming job
(``applyInPandasWithState`` keyed by email). Per user the state is three numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = "attempt_id BIGINT, user_email STRING, login_time TIMESTAMP, outcome STRING, failures INT"


@dataclass(frozen=True)
class LockoutRule:
    max_failures: int = 5
    window_us: int = 300 * 1_000_000
    block_us: int = 300 * 1_000_000

    def step(self, state: tuple[int, int | None, int | None], t_us: int, password_ok: bool):
        """(count, window start, block start) and one attempt -> (outcome, new state).

        During a block the attempt is refused and not counted. A right password succeeds and
        leaves the count. A wrong one restarts the count at 1 when it is 0 or its window opened
        ``window`` or more ago, else adds 1; reaching ``max_failures`` locks, starts the block
        and clears the count.
        """
        count, opened, blocked = state
        if blocked is not None and t_us < blocked + self.block_us:
            return "blocked", state
        if password_ok:
            return "success", state
        if count == 0 or opened is None or t_us - opened >= self.window_us:
            count, opened = 1, t_us
        else:
            count += 1
        if count >= self.max_failures:
            return "locked", (0, opened, t_us)
        return "failed", (count, opened, blocked)


START = (0, None, None)


def _fold(rule: LockoutRule):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        email, state = object(), START
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.user_email != email:
                    email, state = row.user_email, START
                if not row.known:
                    out.append((row.attempt_id, row.user_email, row.login_time, "not_found", 0))
                    continue
                outcome, state = rule.step(state, int(row.t_us), bool(row.password_ok))
                out.append((row.attempt_id, row.user_email, row.login_time, outcome, state[0]))
            yield pd.DataFrame(out, columns=["attempt_id", "user_email", "login_time", "outcome", "failures"])
    return run


def with_known(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag attempts whose email, exactly as typed, is a registered account."""
    emails = accounts.select(F.col("user_email").alias("_email")).distinct()
    return attempts.join(emails, F.col("user_email") == F.col("_email"), "left").withColumn(
        "known", F.col("_email").isNotNull()).drop("_email")


def login_outcomes(attempts: DataFrame, accounts: DataFrame, rule: LockoutRule = LockoutRule()) -> DataFrame:
    """Label every attempt: success, failed, locked, blocked or not_found, with the count.

    Attempts are clustered by email and sorted by (login_time, attempt_id) inside each task;
    Arrow batches stream through the fold, so one user's attempts are never held at once.
    """
    ordered = (
        with_known(attempts, accounts)
        .select("attempt_id", "user_email", "login_time", F.unix_micros("login_time").alias("t_us"),
                "password_ok", "known")
        .repartition("user_email")
        .sortWithinPartitions("user_email", "login_time", "attempt_id")
    )
    return ordered.mapInPandas(_fold(rule), OUTCOME_SCHEMA)
