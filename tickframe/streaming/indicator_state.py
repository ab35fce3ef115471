"""One symbol's trades and indicator checkpoints in Spark's state store."""

from __future__ import annotations

import bisect
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.operators import indicators as ind

#: Trades between two checkpoints.
PART_ROWS = 1_000
#: A trade without a time goes after all others.
NO_TIME = np.iinfo("int64").max
ORDER = ["t", "seq"]
OUTPUT = (
    "stock_symbol STRING, seq BIGINT, trade_timestamp TIMESTAMP, price DOUBLE, quantity INT, sma DOUBLE, ema DOUBLE, "
    "vwap DOUBLE, rsi DOUBLE, macd DOUBLE, macd_signal DOUBLE, macd_hist DOUBLE, upper_band DOUBLE, lower_band DOUBLE, "
    "signal STRING"
)
_STORED = [*ORDER, "price", "quantity", "_cum_pq", "_cum_q"]


class IndicatorSeries(StatefulProcessor):
    """Computes the rows that new trades of a symbol add or change.

    The series is kept in parts of consecutive trades. Each part starts with a checkpoint: the
    averages before it and the trades that its first frames reach back to. An index holds the first
    trade of each part. A batch reads the part that its earliest trade falls into and those after it,
    whose rows change with it: for trades that come in order, the last part alone.
    """

    def __init__(self, part_rows: int = PART_ROWS) -> None:
        self.part_rows = part_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.index = handle.getValueState("index", "firsts BINARY")
        self.parts = handle.getMapState("parts", "number INT", "part BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values(ORDER)[["t", "seq", "price", "quantity"]]
        firsts = pickle.loads(self.index.get()[0]) if self.index.exists() else []
        start = tuple(new.iloc[0][ORDER].astype("int64"))
        at = max(bisect.bisect_right(firsts, start) - 1, 0)
        stored = [pickle.loads(self.parts.getValue((i,))[0]) for i in range(at, len(firsts))]
        lead, state = (stored[0]["lead"], stored[0]["state"]) if stored else (pd.DataFrame(columns=_STORED), None)
        series = pd.concat([*(part["rows"] for part in stored), new]).sort_values(ORDER, ignore_index=True)
        found = ind.continued(lead, series, state)

        firsts = firsts[:at]
        before = pd.concat([lead, found[_STORED]], ignore_index=True) if len(lead) else found[_STORED]
        for begin in range(0, len(found), self.part_rows):
            part = found.iloc[begin : begin + self.part_rows]
            reach = before.iloc[max(0, len(lead) + begin - ind.FRAME_ROWS) : len(lead) + begin]
            checkpoint = state if begin == 0 else np.array(found["_state"].iloc[begin - 1])
            self.parts.updateValue((len(firsts),), (pickle.dumps({"lead": reach, "state": checkpoint, "rows": part[_STORED]}),))
            firsts.append(tuple(part.iloc[0][ORDER].astype("int64")))
        self.index.update((pickle.dumps(firsts),))

        changed = found[(found["t"] > start[0]) | ((found["t"] == start[0]) & (found["seq"] >= start[1]))]
        times = pd.to_datetime(changed["t"].where(changed["t"] != NO_TIME), unit="us")
        changed = changed.assign(stock_symbol=key[0], trade_timestamp=times)
        yield changed[[column.split()[0] for column in OUTPUT.split(", ")]]

    def close(self) -> None:
        pass
