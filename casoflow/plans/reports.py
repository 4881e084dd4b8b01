"""The eight published reports and the department and recovery reports beside them.

Every report reads the analysis base. Status tests are exact: a death is
`estado = 'FALLECIDO'` and a recovery is `recuperado = 'RECUPERADO'`, so other
spellings and NULLs count for neither. Groups compare names exactly as text,
and a NULL key is its own group.

Reports that count by department and date share one pre-aggregate, one row
per (department, date), computed from the base in a single pass with partial
aggregation before the shuffle. The department, daily, monthly and summary
reports and their per-department variants are then sums over that small
table, so the base is scanned once for all of them. The municipality reports
share a municipality aggregate the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import count_where, guarded_rate, month_label, parse_feed_date, percent_rate

# Exact status labels the reports count.
DEATH = "FALLECIDO"
RECOVERED = "RECUPERADO"

TOP_MUNICIPALITIES = 20
MOVING_ROWS = 7
# Accuracy of the approximate percentiles: the rank error is at most n / 10,000.
PERCENTILE_ACCURACY = 10_000

# The order of the rows in each ordered report: its columns and how each is sorted.
ORDER = {
    "casos_por_departamento": [("casos_totales", "desc")],
    "tendencia_temporal": [("fecha", "asc")],
    "top_municipios": [("casos_totales", "desc"), ("municipio_nom", "asc_nulls_last")],
    "evolucion_mensual": [("anio_mes", "asc_nulls_first"), ("departamento_nom", "asc_nulls_first")],
}


def in_report_order(df: DataFrame, report: str) -> DataFrame:
    """df sorted as the report is; reports without an order stay as they are."""
    order = [getattr(F.col(column), how)() for column, how in ORDER.get(report, [])]
    return df.orderBy(*order) if order else df


def is_death(label: str = DEATH) -> F.Column:
    return F.col("estado") == F.lit(label)


def is_recovery(label: str = RECOVERED) -> F.Column:
    return F.col("recuperado") == F.lit(label)


# Shared pre-aggregates -------------------------------------------------------


def department_daily(base: DataFrame) -> DataFrame:
    """Cases, deaths and recoveries per (departamento_nom, fecha)."""
    return base.groupBy("departamento_nom", "fecha").agg(
        F.count(F.lit(1)).alias("casos"),
        count_where(is_death()).alias("fallecidos"),
        count_where(is_recovery()).alias("recuperados"),
    )


def municipality_totals(base: DataFrame) -> DataFrame:
    """Cases, deaths and the largest bed counts per municipio_nom."""
    return base.groupBy("municipio_nom").agg(
        F.count(F.lit(1)).alias("casos_totales"),
        count_where(is_death()).alias("fallecidos"),
        F.max("camas").alias("camas"),
        F.max("camas_uci").alias("camas_uci"),
    )


def recovery_days(base: DataFrame) -> DataFrame:
    """The base with `dias`, the signed days from diagnosis to recovery; NULL unless both dates are known.

    The aggregates over `dias` pass over NULLs. A filter for them would be
    pushed down to the feed and parse both dates a second time.
    """
    return base.withColumn("dias", F.datediff("fecha_recuperado", "fecha_diagnostico"))


def _sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# Reports from the department-by-date aggregate -------------------------------


def casos_por_departamento_from(daily: DataFrame) -> DataFrame:
    return (
        daily.groupBy("departamento_nom")
        .agg(_sum("casos").alias("casos_totales"), _sum("fallecidos").alias("fallecidos"), _sum("recuperados").alias("recuperados"))
        .withColumn("tasa_mortalidad", percent_rate("fallecidos", "casos_totales"))
        .transform(in_report_order, "casos_por_departamento")
    )


def tendencia_temporal_from(daily: DataFrame) -> DataFrame:
    # One row per date: the unpartitioned window sees at most a few thousand rows.
    w = Window.orderBy("fecha").rowsBetween(-(MOVING_ROWS - 1), 0)
    return (
        daily.groupBy("fecha")
        .agg(_sum("casos").alias("casos_diarios"))
        .withColumn("promedio_movil_7d", F.round(F.avg("casos_diarios").over(w), 2))
        .transform(in_report_order, "tendencia_temporal")
    )


def evolucion_mensual_from(daily: DataFrame) -> DataFrame:
    return (
        daily.withColumn("anio_mes", month_label("fecha"))
        .groupBy("anio_mes", "departamento_nom")
        .agg(_sum("casos").alias("casos_totales"), _sum("fallecidos").alias("fallecidos"), _sum("recuperados").alias("recuperados"))
        .transform(in_report_order, "evolucion_mensual")
    )


def resumen_ejecutivo_from(daily: DataFrame) -> DataFrame:
    """Always one row; on empty input (0, 0, 0, NULL)."""
    return daily.agg(
        _sum("casos").alias("total_casos"),
        _sum("fallecidos").alias("total_fallecidos"),
        _sum("recuperados").alias("total_recuperados"),
    ).withColumn("tasa_mortalidad", guarded_rate("total_fallecidos", "total_casos"))


def daily_cases_by_department_from(daily: DataFrame) -> DataFrame:
    # Each department holds one row per date, so its window partition stays small.
    w = Window.partitionBy("departamento_nom").orderBy("fecha").rowsBetween(-(MOVING_ROWS - 1), 0)
    return daily.select(
        "departamento_nom",
        "fecha",
        F.col("casos").alias("casos_diarios"),
        F.round(F.avg("casos").over(w), 2).alias("promedio_movil_7d"),
    )


def cumulative_cases_by_department_from(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("departamento_nom").orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "departamento_nom",
        "fecha",
        "casos",
        "fallecidos",
        F.sum("casos").over(w).alias("casos_acumulados"),
        F.sum("fallecidos").over(w).alias("fallecidos_acumulados"),
    )


# Reports from the municipality aggregate -------------------------------------


def capacidad_hospitalaria_from(towns: DataFrame) -> DataFrame:
    return towns.select(
        "municipio_nom",
        "camas",
        "camas_uci",
        "casos_totales",
        guarded_rate("casos_totales", "camas").alias("casos_por_100_camas"),
    )


def top_municipios_from(towns: DataFrame, k: int = TOP_MUNICIPALITIES) -> DataFrame:
    """The k municipalities with most cases; ties broken by name, NULL last."""
    return (
        in_report_order(towns, "top_municipios")
        .limit(k)
        .select(
            "municipio_nom",
            "casos_totales",
            "fallecidos",
            "camas",
            "camas_uci",
            guarded_rate("casos_totales", "camas").alias("casos_por_100_camas"),
        )
    )


# Reports over the base --------------------------------------------------------


def casos_por_departamento(base: DataFrame) -> DataFrame:
    """Cases, deaths, recoveries and deaths per 100 cases by department, most cases first."""
    return casos_por_departamento_from(department_daily(base))


def tendencia_temporal(base: DataFrame) -> DataFrame:
    """Daily cases with a moving average over the current and six previous rows."""
    return tendencia_temporal_from(department_daily(base))


def distribucion_edad_sexo(base: DataFrame) -> DataFrame:
    """Cases and unrounded mean age (unit ignored) by recorded sex."""
    return base.groupBy("sexo").agg(F.count(F.lit(1)).alias("casos_totales"), F.avg("edad").alias("edad_promedio"))


def top_municipios(base: DataFrame, k: int = TOP_MUNICIPALITIES) -> DataFrame:
    """The 20 municipality names with most cases, with deaths, beds and cases per 100 beds."""
    return top_municipios_from(municipality_totals(base), k)


def capacidad_hospitalaria(base: DataFrame) -> DataFrame:
    """Beds and cases per 100 beds for every municipality name with a case."""
    return capacidad_hospitalaria_from(municipality_totals(base))


def evolucion_mensual(base: DataFrame) -> DataFrame:
    """Cases, deaths and recoveries by month of `fecha` and department."""
    return evolucion_mensual_from(department_daily(base))


def analisis_recuperacion(base: DataFrame) -> DataFrame:
    """One row: count, mean and approximate median of days from diagnosis to recovery."""
    return recovery_days(base).agg(
        F.count("dias").alias("n_registros"),
        F.avg("dias").alias("promedio_dias"),
        F.percentile_approx("dias", 0.5, PERCENTILE_ACCURACY).alias("mediana_dias"),
    )


def resumen_ejecutivo(base: DataFrame) -> DataFrame:
    """One row: total cases, deaths, recoveries and deaths per 100 cases."""
    return resumen_ejecutivo_from(department_daily(base))


def daily_cases_by_department(base: DataFrame) -> DataFrame:
    """Daily cases per department with a seven-row moving average within it."""
    return daily_cases_by_department_from(department_daily(base))


def cumulative_cases_by_department(base: DataFrame) -> DataFrame:
    """Running totals of cases and deaths per department by date."""
    return cumulative_cases_by_department_from(department_daily(base))


def recovery_by_department(base: DataFrame) -> DataFrame:
    """Count, mean and approximate median recovery days per department."""
    days = recovery_days(base).groupBy("departamento_nom").agg(
        F.count("dias").alias("n_registros"),
        F.avg("dias").alias("promedio_dias"),
        F.percentile_approx("dias", 0.5, PERCENTILE_ACCURACY).alias("mediana_dias"),
    )
    return days.where("n_registros > 0")


def approx_recovery_quantiles(base: DataFrame) -> DataFrame:
    """One row: n and the approximate 25th, 50th, 75th and 90th percentiles of recovery days."""
    q = F.percentile_approx("dias", [0.25, 0.5, 0.75, 0.9], PERCENTILE_ACCURACY)
    return recovery_days(base).agg(F.count("dias").alias("n"), q.alias("_q")).select(
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def age_band(edad: str = "edad", unit: str = "unidad_medida") -> F.Column:
    """Ten-year band lower bound of the age in years; 80 covers 80 and over."""
    years = (
        F.when(F.col(edad).isNull(), F.lit(None))
        .when(F.col(unit) == 1, F.col(edad))
        .when(F.col(unit).isin(2, 3), F.lit(0))
    )
    return F.when(years >= 0, F.least(F.floor(years / 10) * 10, F.lit(80))).cast("int")


def age_band_distribution(base_with_units: DataFrame) -> DataFrame:
    """Cases and deaths by age band and recorded sex; needs `unidad_medida` beside `edad`."""
    return (
        base_with_units.withColumn("banda", age_band())
        .groupBy("banda", "sexo")
        .agg(F.count(F.lit(1)).alias("casos"), count_where(is_death()).alias("fallecidos"))
    )


def case_fatality_by_age_band(base_with_units: DataFrame) -> DataFrame:
    """Deaths per 100 cases by age band and department; needs `unidad_medida` beside `edad`."""
    return (
        base_with_units.withColumn("banda", age_band())
        .groupBy("banda", "departamento_nom")
        .agg(F.count(F.lit(1)).alias("casos"), count_where(is_death()).alias("fallecidos"))
        .withColumn("tasa_letalidad", percent_rate("fallecidos", "casos"))
    )


def active_cases_by_department(base_with_deaths: DataFrame) -> DataFrame:
    """How many people were ill at once: cases that start, end and are active, by department and day.

    Needs `fecha_muerte` beside the base's columns. A case is active from `fecha` until the day before its
    recovery or death, whichever is first. Left out are cases that end by `fecha`, and cases that are
    over without a known end. Days on which no case of a department starts or ends have no row.
    """
    ended = F.least("fecha_recuperado", parse_feed_date("fecha_muerte"))
    over = F.coalesce(is_death(), F.lit(False)) | F.coalesce(is_recovery(), F.lit(False))
    ill = base_with_deaths.select("departamento_nom", "fecha", ended.alias("fin"), over.alias("cerrado")).where(
        (F.col("fin") > F.col("fecha")) | (F.col("fin").isNull() & ~F.col("cerrado"))
    )
    start = F.struct(F.col("fecha").alias("dia"), F.lit(1).alias("nuevo"), F.lit(0).alias("fin"))
    end = F.struct(F.col("fin").alias("dia"), F.lit(0).alias("nuevo"), F.lit(1).alias("fin"))
    daily = (
        ill.select("departamento_nom", F.inline(F.array(start, end)))
        .where(F.col("dia").isNotNull())
        .groupBy("departamento_nom", "dia")
        .agg(_sum("nuevo").alias("nuevos"), _sum("fin").alias("cerrados"))
    )
    # Each department holds one row per date, so its window partition stays small.
    w = Window.partitionBy("departamento_nom").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("activos", F.sum(F.col("nuevos") - F.col("cerrados")).over(w))


# Names and builders of the eight published reports, in publishing order.
PUBLISHED = [
    "casos_por_departamento",
    "tendencia_temporal",
    "distribucion_edad_sexo",
    "top_municipios",
    "capacidad_hospitalaria",
    "evolucion_mensual",
    "analisis_recuperacion",
    "resumen_ejecutivo",
]


def published_reports(base: DataFrame, daily: DataFrame | None = None, towns: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight reports over one base, sharing the given or derived pre-aggregates."""
    daily = department_daily(base) if daily is None else daily
    towns = municipality_totals(base) if towns is None else towns
    return {
        "casos_por_departamento": casos_por_departamento_from(daily),
        "tendencia_temporal": tendencia_temporal_from(daily),
        "distribucion_edad_sexo": distribucion_edad_sexo(base),
        "top_municipios": top_municipios_from(towns),
        "capacidad_hospitalaria": capacidad_hospitalaria_from(towns),
        "evolucion_mensual": evolucion_mensual_from(daily),
        "analisis_recuperacion": analisis_recuperacion(base),
        "resumen_ejecutivo": resumen_ejecutivo_from(daily),
    }
