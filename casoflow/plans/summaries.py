"""Monthly summaries that answer questions about any run of months without reading cases again.

Recovery times: per department and month of diagnosis, how many cases took how many days. The days between
two dates are few different numbers, so the summary stays small and its medians are exact.

Distinct cases: per department and landing month, a sketch of the case numbers. Sketches of several months
can be merged, and a case in more than one of them counts once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import month_label, utc_date
from casoflow.plans.reports import recovery_days

#: Size of a sketch as a power of two; the error is about 1.6 % for 12.
SKETCH_BITS = 12


def recovery_summaries(base: DataFrame) -> DataFrame:
    """Per departamento_nom and `mes` of diagnosis: the `dias` until recovery that occur, and how many cases took them."""
    counts = recovery_days(base).groupBy("departamento_nom", month_label("fecha_diagnostico").alias("mes"), "dias").agg(F.count("*").alias("casos"))
    known = counts.where("dias is not null")
    return known.groupBy("departamento_nom", "mes").agg(F.array_sort(F.collect_list(F.struct("dias", "casos"))).alias("tiempos"))


def _periods(rows: pd.DataFrame) -> pd.DataFrame:
    """Every run of months of one department, from its counts by month and days."""
    counts = rows.pivot_table(index="mes", columns="dias", values="casos", aggfunc="sum", fill_value=0).sort_index()
    months, days = counts.index.to_numpy(), counts.columns.to_numpy()
    # Counts up to each month: the difference of two rows is the run of months between them.
    until = np.vstack([np.zeros(len(days), np.int64), counts.to_numpy().cumsum(axis=0)])
    found = []
    for first in range(len(months)):
        held = until[first + 1 :] - until[first]
        ranks = held.cumsum(axis=1)
        n = ranks[:, -1]
        medians = days[(ranks < ((n + 1) // 2)[:, None]).sum(axis=1)]
        found.append(pd.DataFrame({"desde": months[first], "hasta": months[first:], "n_registros": n, "promedio_dias": held @ days / n, "mediana_dias": medians}))
    return pd.concat(found).assign(departamento_nom=rows["departamento_nom"].iloc[0])


def recovery_by_period(summaries: DataFrame) -> DataFrame:
    """Count, mean and median of the days to recovery by departamento_nom and run of months `desde` to `hasta`."""
    counts = summaries.select("departamento_nom", "mes", F.inline("tiempos"))
    schema = "departamento_nom string, desde string, hasta string, n_registros long, promedio_dias double, mediana_dias int"
    # A department has a row per month and number of days, however many cases it has.
    return counts.groupBy("departamento_nom").applyInPandas(_periods, schema)


def landing_summaries(feed: DataFrame) -> DataFrame:
    """Per departamento_nom and landing month `mes` (UTC): a sketch of the different cases landed."""
    month = month_label(utc_date("cargado_en")).alias("mes")
    return feed.groupBy("departamento_nom", month).agg(F.hll_sketch_agg("id_de_caso", SKETCH_BITS).alias("casos"))


def distinct_cases_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated different cases by departamento_nom and run of landing months `desde` to `hasta`."""
    dated = summaries.withColumn("months", F.collect_set("mes").over(Window.partitionBy("departamento_nom")))
    begun = dated.withColumn("desde", F.explode(F.filter("months", lambda m: m <= F.col("mes"))))
    run = Window.partitionBy("departamento_nom", "desde").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("casos").over(run))
    return begun.select("departamento_nom", "desde", F.col("mes").alias("hasta"), merged.alias("casos_aprox"))
