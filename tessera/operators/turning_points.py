"""Highs and lows at which a series turned by some share of its value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def table_function(share: float):
    """A table function over the rows ``series, time, value`` of one series in order of time.

    It holds one or two candidates, never the series. A row that it can't take
    comes back with its ``problem`` and changes nothing else.
    """
    class TurningPoints:
        def __init__(self):
            self.low = self.high = None  # time and value of the candidates

        def eval(self, row):
            series, time, value = row["series"], row["time"], row["value"]
            if value is None or not math.isfinite(value) or value <= 0:
                yield series, time, None, value, None, "not a finite number above 0"
            elif self.low and value >= (1 + share) * self.low[1]:
                yield series, self.low[0], "low", self.low[1], time, None
                self.low, self.high = None, (time, value)
            elif self.high and value <= (1 - share) * self.high[1]:
                yield series, self.high[0], "high", self.high[1], time, None
                self.low, self.high = (time, value), None
            else:
                first = not self.low and not self.high
                if first or self.low and value < self.low[1]:
                    self.low = time, value
                if first or self.high and value > self.high[1]:
                    self.high = time, value

    return F.udtf(TurningPoints, returnType="series string, time timestamp, kind string, value double, "
                                            "confirmed_at timestamp, problem string")


def turning_points(df: DataFrame, series: str, time: str, value: str, share: float = 0.01) -> DataFrame:
    """``series, time, kind, value, confirmed_at, problem``: the points of each series, and the rows set aside.

    A low is confirmed by the first later value at least ``share`` above it, a
    high by the first at least ``share`` below it. After a point is confirmed,
    only the opposite extreme since then can be the next. Of equal values the
    earliest counts. ``df`` needs one row per series and time. Rows whose value
    is null, not finite or not above 0 have a ``problem`` and no ``kind``.
    """
    rows = df.select(F.col(series).alias("series"), F.col(time).alias("time"), F.col(value).cast("double").alias("value"))
    return table_function(share)(rows.asTable().partitionBy("series").orderBy("time"))
