"""How the epidemic spreads and how cases end: reproduction numbers and outcome curves."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import fold_name
from casoflow.functions.dates import parse_feed_date
from casoflow.plans.reports import age_band, is_death, is_recovery

#: k days pass between an infection and the next with weight k * DECAY**k / SCALE; the weights sum to 1, their mean is 5.
DECAY, SCALE = 2 / 3, 6
#: Days over which cases are summed up.
DAYS = 7


def _with_expected(rows: pd.DataFrame) -> pd.DataFrame:
    """Add `esperados` to one department's days: the infections that all its earlier cases lead to on that day.

    Two sums over the earlier cases, one of DECAY**k and one of k * DECAY**k, are carried from day to day.
    """
    rows = rows.sort_values("dia", ignore_index=True)
    expected, plain, weighted, last = [], 0.0, 0.0, None
    for day, cases in zip(rows["dia"].tolist(), rows["casos"].tolist()):
        if last is not None:
            passed = DECAY ** (day - last)
            plain, weighted = passed * plain, passed * (weighted + (day - last) * plain)
        expected.append(weighted / SCALE)
        plain, last = plain + cases, day
    return rows.assign(esperados=expected)


def reproduction_number_by_department(base: DataFrame) -> DataFrame:
    """How many people a case infects: cases of seven days over those that earlier cases lead to, by department.

    One row per folded department name and day with a case. `r` is null where nothing could be expected, as on
    the first day. Later cases change no earlier row.
    """
    daily = base.groupBy(fold_name("departamento_nom").alias("departamento"), "fecha").agg(F.count("*").alias("n"))
    # Only days that some sum needs; a department has at most DAYS rows per day with cases.
    needed = daily.select("departamento", "n", F.unix_date("fecha").alias("con_casos"), F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("antes"))
    needed = needed.groupBy("departamento", (F.col("con_casos") - F.col("antes")).alias("dia")).agg(
        F.coalesce(F.sum(F.when(F.col("antes") == 0, F.col("n"))), F.lit(0)).alias("casos")
    )
    expected = needed.groupBy("departamento").applyInPandas(_with_expected, "departamento string, dia int, casos long, esperados double")
    week = Window.partitionBy("departamento").orderBy("dia").rangeBetween(1 - DAYS, 0)
    summed = expected.select(
        "departamento", F.date_from_unix_date("dia").alias("fecha"), "casos",
        F.sum("casos").over(week).alias("casos_7d"), F.sum("esperados").over(week).alias("esperados"),
    )
    r = F.when(F.col("esperados") > 0, F.col("casos_7d") / F.col("esperados"))
    return summed.where("casos > 0").drop("casos").withColumn("r", r)


def outcome_curves_by_age_band(base: DataFrame, day: F.Column) -> DataFrame:
    """Probability of having died or recovered within so many days of diagnosis, by age band, as known on `day`.

    Needs `fecha_muerte` and `unidad_medida` beside the base's columns. Cases still open on `day` count as long
    as they were followed, so they don't lower the probabilities (the Aalen-Johansen estimate). Cases that are
    over without a known end are left out.
    """
    death, recovery = parse_feed_date("fecha_muerte"), F.col("fecha_recuperado")
    over = F.coalesce(is_death(), F.lit(False)) | F.coalesce(is_recovery(), F.lit(False))
    cases = base.where(F.col("fecha") <= day).select(
        age_band().alias("banda"), "fecha", death.alias("muerte"), F.least(death, recovery).alias("fin"), over.alias("cerrado")
    )
    known = cases.where("fin is not null or not cerrado").withColumn("ended", F.coalesce(F.col("fin") <= day, F.lit(False)))
    died = F.col("ended") & F.coalesce(F.col("muerte") == F.col("fin"), F.lit(False))
    length = F.greatest(F.datediff(F.when(F.col("ended"), F.col("fin")).otherwise(day), "fecha"), F.lit(0))
    lengths = known.groupBy("banda", length.alias("dia")).agg(
        F.count("*").alias("casos"), F.count_if(died).alias("fallecidos"), F.count_if(F.col("ended") & ~died).alias("recuperados")
    )
    # One row per band and length from here on.
    by_length = Window.partitionBy("banda").orderBy("dia")
    at_risk = F.sum("casos").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    ends = lengths.withColumn("en_riesgo", at_risk).where("fallecidos + recuperados > 0")
    # Only a band's longest length can end all cases at risk, and no row comes after it.
    stay = F.log1p(-(F.col("fallecidos") + F.col("recuperados")) / F.col("en_riesgo"))
    before = by_length.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("open", F.exp(F.coalesce(F.sum(stay).over(before), F.lit(0.0))))
    so_far = by_length.rowsBetween(Window.unboundedPreceding, 0)
    chance = {c: F.sum(F.col("open") * F.col(c) / F.col("en_riesgo")).over(so_far) for c in ("fallecidos", "recuperados")}
    return ends.select(
        "banda", "dia", "en_riesgo", "fallecidos", "recuperados",
        chance["fallecidos"].alias("prob_muerte"), chance["recuperados"].alias("prob_recuperado"),
    )
