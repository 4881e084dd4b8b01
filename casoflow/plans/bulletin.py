"""The daily bulletin: what each landing day added to the cases, deaths and recoveries known so far.

A case counts as its latest row landed by the end of the day says. So every row that replaces an earlier one
takes the case away from where it counted and adds it where it counts now. These changes are summed per day
and department, and running sums over them give the totals of all days at once, without a pass per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import utc_date
from casoflow.functions.dates import with_feed_dates
from casoflow.plans.reports import is_death, is_recovery
from casoflow.plans.trusted import ANALYSIS_FEED_COLUMNS, current_cases

COUNTS = ["casos", "fallecidos", "recuperados"]


def _daily_changes(feed: DataFrame) -> DataFrame:
    """By landing day `dia` and departamento_nom: by how much each count changed."""
    landed = feed.withColumn("dia", utc_date("cargado_en"))
    states = current_cases(landed, [*ANALYSIS_FEED_COLUMNS, "dia"], per=["dia"])
    dated = with_feed_dates(states, {"_diagnostico": "fecha_diagnostico", "_reporte": "fecha_reporte_web"})
    counts = F.coalesce("_diagnostico", "_reporte").isNotNull()
    flags = [counts, counts & is_death(), counts & is_recovery()]
    now = F.struct("departamento_nom", *[F.coalesce(f, F.lit(False)).cast("int").alias(c) for f, c in zip(flags, COUNTS)])
    # At most one row per case and day is left, so no case's window grows beyond the number of days.
    before = F.lag("now").over(Window.partitionBy("id_de_caso").orderBy("dia"))
    versions = dated.select("id_de_caso", "dia", now.alias("now")).withColumn("before", before)
    taken = F.struct("before.departamento_nom", *[(-F.col(f"before.{c}")).alias(c) for c in COUNTS])
    moves = versions.select("dia", F.inline(F.array("now", taken))).where("casos <> 0")
    return moves.groupBy("dia", "departamento_nom").agg(*[F.sum(c).alias(c) for c in COUNTS])


def daily_bulletin(feed: DataFrame) -> DataFrame:
    """New and total cases, deaths and recoveries by landing day and department with a case by then.

    New counts are the day's totals less those of the landing day before; corrections can make them negative.
    """
    # One row per landing day, numbered in order.
    days = feed.select(utc_date("cargado_en").alias("dia")).distinct()
    days = days.select("dia", F.row_number().over(Window.orderBy("dia")).alias("n"), F.count("*").over(Window.partitionBy()).alias("days"))

    # Each department holds one row per day with a change, so its window partition stays small.
    by_day = Window.partitionBy("departamento_nom").orderBy("n")
    totals = _daily_changes(feed).join(days, "dia").select(
        "departamento_nom",
        "n",
        *[F.col(c).alias(f"{c}_nuevos") for c in COUNTS],
        *[F.sum(c).over(by_day).alias(f"{c}_totales") for c in COUNTS],
        (F.coalesce(F.lead("n").over(by_day), F.col("days") + 1) - 1).cast("int").alias("until"),
    )
    # Totals hold until the department's next change.
    held = totals.where("casos_totales > 0").select("*", F.explode(F.sequence("n", "until")).alias("at"))
    new = [F.when(F.col("at") == F.col("n"), F.col(f"{c}_nuevos")).otherwise(0).alias(f"{c}_nuevos") for c in COUNTS]
    dates = days.select(F.col("n").alias("at"), F.col("dia").alias("fecha_carga"))
    return held.join(dates, "at").select("fecha_carga", "departamento_nom", *new, *[f"{c}_totales" for c in COUNTS])
