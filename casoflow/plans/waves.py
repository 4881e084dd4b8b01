"""When each wave of cases began: days from which cases outrun a department's mean for good.

The excess is a department's running number of cases less what its mean per day would have brought by then.
It falls between waves and rises during them, so a wave begins after a low of the excess. A low counts only
if the excess rises from it by a twentieth of all cases before it falls below it, and came down by as much
before; smaller dips belong to the wave around them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import fold_name

#: The part of a department's cases by which the excess must rise from a low.
SHARE = 20


def _excess(base: DataFrame) -> DataFrame:
    """Per department and day from the day before its first case on: `e`, its excess times its number of days.

    Whole numbers keep equal excesses equal. The days are as many as the calendar has, however many cases.
    """
    cases = base.groupBy(fold_name("departamento_nom").alias("departamento"), "fecha").agg(F.count("*").alias("casos"))
    of_department = Window.partitionBy("departamento")
    known = cases.withColumns(
        {
            "until": F.coalesce(F.lead("fecha").over(of_department.orderBy("fecha")), F.date_add("fecha", 1)),
            "first": F.min("fecha").over(of_department),
            "days": F.datediff(F.max("fecha").over(of_department), F.min("fecha").over(of_department)) + 1,
            "total": F.sum("casos").over(of_department),
        }
    )
    # Days without cases follow the day with cases before them.
    start = F.when(F.col("fecha") == F.col("first"), F.date_sub("fecha", 1)).otherwise(F.col("fecha"))
    days = known.select("*", F.explode(F.sequence(start, F.date_sub("until", 1))).alias("dia"))
    days = days.withColumn("casos", F.when(F.col("dia") == F.col("fecha"), F.col("casos")).otherwise(0))
    seen = F.sum("casos").over(of_department.orderBy("dia"))
    passed = F.datediff("dia", "first") + 1
    return days.select("departamento", "dia", "casos", "days", "total", (seen * F.col("days") - F.col("total") * passed).alias("e"))


def _lows(days: list[int], rise: int) -> list[int]:
    """The places of the lows in a department's excesses, in order."""
    lows, low, high = [], 0, None
    for k, e in enumerate(days):
        if high is None:  # looking for a low: the first of the smallest values since the last fall
            if e < days[low]:
                low = k
            elif e >= days[low] + rise:
                lows.append(low)
                high = e
        elif e > high:
            high = e
        elif e <= high - rise:
            low, high = k, None
    return lows


def wave_onsets_by_department(base: DataFrame) -> DataFrame:
    """One row per department and wave: its first day, the day its excess was largest, and the cases in between."""

    def waves(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("dia", ignore_index=True)
        excess = (rows["e"] * SHARE).tolist()
        lows = _lows(excess, int(rows["total"][0]) * int(rows["days"][0]))
        found = []
        for low, following in zip(lows, [*lows[1:], len(excess) - 1]):
            peak = max(range(low + 1, following + 1), key=lambda k: (excess[k], -k))
            found.append((rows["departamento"][0], rows["dia"][low + 1], rows["dia"][peak], int(rows["casos"][low + 1 : peak + 1].sum())))
        return pd.DataFrame(found, columns=["departamento", "inicio", "fin", "casos"])

    return _excess(base).groupBy("departamento").applyInPandas(waves, "departamento string, inicio date, fin date, casos long")
