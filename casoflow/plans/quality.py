"""Data-quality and feed-profile jobs, and the reports that read the current cases.

These make the feed's dirt visible: unparsed dates, code and label spellings,
re-sends and later versions, late landings, names shared by several places,
and the rows each join loses. All are aggregations with partial aggregation
before the shuffle; none collects rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow import schemas
from casoflow.functions import (
    DEPARTMENT_WIDTH,
    MUNICIPALITY_WIDTH,
    count_where,
    fold_name,
    guarded_rate,
    is_digit_code,
    month_label,
    normalize_code,
    parse_feed_date,
    percent_rate,
    trim_blanks,
    utc_date,
)
from casoflow.functions.dates import with_feed_dates
from casoflow.operators.dimensions import (
    KEY,
    KeyedDimension,
    attach,
    capacity_names,
    repeated_keys,
)
from casoflow.plans.base import CAPACITY_MATCH, with_capacity, with_fecha
from casoflow.plans.reports import DEATH, PERCENTILE_ACCURACY, PUBLISHED, is_death
from casoflow.plans.trusted import ANALYSIS_FEED_COLUMNS, current_cases, department_key, with_report_date

# Feed rows that land more than this many days after their report date are late.
LATE_DAYS = 7


def _n() -> F.Column:
    return F.count(F.lit(1))


def _unpivot(df: DataFrame, columns: list[str], name: str = "columna", value: str = "valor") -> DataFrame:
    """One row per (input row, column): the column's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


# Reports over the current cases ----------------------------------------------


def daily_deaths_by_death_date(cases: DataFrame) -> DataFrame:
    """Deaths per date of death; cases whose death date does not parse form the NULL row.

    Deaths are first counted per death-date text, so the date rule runs once
    per distinct text rather than once per case.
    """
    per_text = cases.where(F.col("estado") == DEATH).groupBy("fecha_muerte").agg(_n().alias("n"))
    return (
        per_text.groupBy(parse_feed_date("fecha_muerte").alias("fecha_muerte"))
        .agg(F.sum("n").cast("bigint").alias("fallecidos"))
        .orderBy(F.col("fecha_muerte").asc_nulls_first())
    )


def reporting_delay_by_month(cases: DataFrame) -> DataFrame:
    """Signed days from symptom onset to report, by report month."""
    df = with_feed_dates(
        cases.select("fecha_inicio_sintomas", "fecha_reporte_web"),
        {"inicio": "fecha_inicio_sintomas", "reporte": "fecha_reporte_web"},
    ).where(F.col("inicio").isNotNull() & F.col("reporte").isNotNull())
    return (
        df.withColumn("demora", F.datediff("reporte", "inicio"))
        .groupBy(month_label("reporte").alias("anio_mes"))
        .agg(
            _n().alias("n"),
            F.avg("demora").alias("promedio"),
            F.percentile_approx("demora", 0.5, PERCENTILE_ACCURACY).alias("mediana"),
        )
    )


def mortality_by_municipality_code(cases: DataFrame) -> DataFrame:
    """Cases, deaths and deaths per 100 cases by normalized municipality code."""
    return (
        cases.groupBy(normalize_code("ciudad_municipio", MUNICIPALITY_WIDTH).alias("codigo_municipio"))
        .agg(_n().alias("casos"), count_where(is_death()).alias("fallecidos"))
        .withColumn("tasa_mortalidad", percent_rate("fallecidos", "casos"))
    )


def imported_cases_by_country(cases: DataFrame) -> DataFrame:
    """Imported cases and their deaths by country of travel (labels folded)."""
    return (
        cases.where(fold_name("fuente_tipo_contagio") == "IMPORTADO")
        .groupBy("pais_viajo_1_cod")
        .agg(_n().alias("casos"), count_where(fold_name("estado") == DEATH).alias("fallecidos"))
    )


# Folded location labels and the column that counts each.
LOCATIONS = {"CASA": "en_casa", "HOSPITAL": "hospital", "HOSPITAL UCI": "uci", "FALLECIDO": "fallecidos"}


def hospital_load_by_department(cases: DataFrame) -> DataFrame:
    """Current cases per department name by where they are, from the folded `ubicacion`.

    Other labels (such as N/A) and NULLs count only in `casos`.
    """
    place = fold_name("ubicacion")
    counts = [count_where(place == F.lit(label)).alias(name) for label, name in LOCATIONS.items()]
    return cases.groupBy("departamento_nom").agg(_n().alias("casos"), *counts)


def approx_distinct_cases_by_department(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cases per department name over all landed rows (HyperLogLog++)."""
    return feed.groupBy("departamento_nom").agg(
        F.approx_count_distinct("id_de_caso", rsd).alias("casos_aprox")
    )


def incidence_per_100k(trusted: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants for each matched population row."""
    return (
        trusted.where(F.col("codigo_departamento").isNotNull())
        .groupBy("codigo_departamento")
        .agg(
            F.first("departamento_nombre_normalizado").alias("departamento"),
            F.first("poblacion").alias("poblacion"),
            _n().alias("casos"),
            count_where(is_death()).alias("fallecidos"),
        )
        .withColumn("tasa_100k", guarded_rate("casos", "poblacion", 100_000.0))
    )


def weekly_incidence_by_department(trusted: DataFrame) -> DataFrame:
    """Cases per 100,000 inhabitants per matched department and report week (weeks start on Monday)."""
    return (
        trusted.where(F.col("codigo_departamento").isNotNull() & F.col("fecha_reporte_web_date").isNotNull())
        .groupBy("codigo_departamento", F.date_trunc("week", "fecha_reporte_web_date").cast("date").alias("semana"))
        .agg(F.first("poblacion").alias("poblacion"), _n().alias("casos"))
        .withColumn("tasa_100k", guarded_rate("casos", "poblacion", 100_000.0))
        .select("codigo_departamento", "semana", "casos", "poblacion", "tasa_100k")
    )


# Join losses ----------------------------------------------------------------


def unmatched_population_codes(cases: DataFrame, population: KeyedDimension) -> DataFrame:
    """Normalized department codes of current cases that match no population row."""
    keyed = cases.withColumn("codigo", department_key())
    keys = population.for_join().select(F.col(KEY).alias("codigo"))
    return (
        keyed.join(keys, "codigo", "left_anti")
        .groupBy("codigo")
        .agg(_n().alias("casos"), F.countDistinct("departamento_nom").alias("nombres"))
    )


def unmatched_capacity_names(base: DataFrame) -> DataFrame:
    """Folded municipality names of the base that match no capacity row."""
    return (
        base.where(F.col(CAPACITY_MATCH).isNull())
        .groupBy(fold_name("municipio_nom").alias("nombre"))
        .agg(_n().alias("casos"), F.countDistinct("municipio_nom").alias("variantes"))
    )


def population_left_join(feed: DataFrame, population: KeyedDimension) -> DataFrame:
    """Every feed row with its matched population row, or NULLs."""
    joined = attach(
        feed.select("id_de_caso", "cargado_en", "departamento"),
        department_key(),
        population,
        ["codigo_departamento", "departamento_nombre_normalizado", "poblacion"],
    )
    return joined.select(
        "id_de_caso",
        "cargado_en",
        "departamento",
        "codigo_departamento",
        F.col("departamento_nombre_normalizado").alias("departamento_nombre"),
        "poblacion",
    )


def capacity_left_join(feed: DataFrame, capacity: KeyedDimension) -> DataFrame:
    """Each distinct feed municipality name with its matched capacity row, or NULLs."""
    names = feed.select("ciudad_municipio_nom").where(F.col("ciudad_municipio_nom").isNotNull()).distinct()
    return attach(names, fold_name("ciudad_municipio_nom"), capacity, ["id_municipio", "camas", "camas_uci"])


def dimension_key_check(population: DataFrame, capacity: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Every repeated or NULL normalized key of the joined dimensions."""

    def report(df: DataFrame, key: F.Column, table: str, column: str) -> DataFrame:
        k = df.select(key.cast("string").alias(KEY))
        nulls = k.where(F.col(KEY).isNull()).groupBy(KEY).agg(_n().alias("filas"))
        both = repeated_keys(k, F.col(KEY)).unionByName(nulls)
        return both.select(
            F.lit(table).alias("tabla"), F.lit(column).alias("columna"), F.col(KEY).alias("clave"), "filas"
        )

    return (
        report(population, normalize_code("codigo_departamento", DEPARTMENT_WIDTH), "poblacion_departamento", "codigo_departamento")
        .unionByName(report(capacity_names(capacity, aliases), fold_name("municipio"), "capacidad_municipio", "municipio"))
        .unionByName(report(capacity, F.col("id_municipio"), "capacidad_municipio", "id_municipio"))
    )


# Feed profile ---------------------------------------------------------------


def null_profile(feed: DataFrame, schema: T.StructType) -> DataFrame:
    """Per column: rows, NULLs, blank texts (text columns only) and distinct values.

    Rows are first counted per column and value, before any shuffle as far as
    each task sees them, so only different values move.
    """
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    exact = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in schema.fields]
    names = schema.fieldNames()
    values = _unpivot(feed.select(*exact), names).groupBy("columna", "valor").agg(_n().alias("n"))
    profile = values.groupBy("columna").agg(
        F.sum(F.when(F.col("valor").isNull(), F.col("n"))).alias("nulos"),
        F.sum(F.when(trim_blanks(F.col("valor")) == "", F.col("n"))).alias("vacios"),
        F.count("valor").alias("distintos"),
    )
    rows = feed.agg(_n().alias("filas")).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("columna"), "filas")
    none = F.lit(0).cast("bigint")
    return rows.join(profile, "columna", "left").select(
        "columna",
        "filas",
        F.coalesce("nulos", none).alias("nulos"),
        F.when(F.col("columna").isin(*texts), F.coalesce("vacios", none)).alias("vacios"),
        F.coalesce("distintos", none).alias("distintos"),
    )


def _by_case(feed: DataFrame) -> DataFrame:
    """The feed with the rows of a case in one task.

    Few feed rows are equal, so comparing whole rows before they move would fill the reading tasks' memory for little.
    """
    return feed.repartition("id_de_caso")


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Each feed row that occurs two or more times, with its number of occurrences."""
    return (
        _by_case(feed)
        .groupBy(*feed.columns)
        .agg(_n().alias("veces"))
        .where(F.col("veces") >= 2)
        .select("id_de_caso", "cargado_en", "veces")
    )


def dedupe_rows(feed: DataFrame) -> DataFrame:
    """Each distinct feed row once; every distinct version of a case is kept."""
    return _by_case(feed).dropDuplicates()


def case_version_history(feed: DataFrame) -> DataFrame:
    """Cases with two or more distinct rows: versions, landing span, first and last outcome.

    Rows move once, to their case's task; there exact copies collapse first.
    """
    versions = _by_case(feed).dropDuplicates()
    return (
        versions.groupBy("id_de_caso")
        .agg(
            _n().alias("versiones"),
            F.min("cargado_en").alias("primera_carga"),
            F.max("cargado_en").alias("ultima_carga"),
            F.min_by("recuperado", "cargado_en").alias("recuperado_inicial"),
            F.max_by("recuperado", "cargado_en").alias("recuperado_final"),
        )
        .where(F.col("versiones") >= 2)
    )


def late_arriving_rows(feed: DataFrame, threshold_days: int = LATE_DAYS) -> DataFrame:
    """Landing delay after the report date, by report month.

    Rows are first counted per (report-date text, landing date), so the date
    rule runs once per distinct pair rather than once per row.
    """
    pairs = feed.groupBy("fecha_reporte_web", utc_date("cargado_en").alias("carga")).agg(_n().alias("n"))
    # The count, always above 0, keeps the filter from being pushed below the aggregate.
    date = F.when(F.col("n") > 0, parse_feed_date("fecha_reporte_web"))
    df = pairs.select(date.alias("reporte"), "carga", "n").where(F.col("reporte").isNotNull())
    return (
        df.withColumn("retraso", F.datediff("carga", "reporte"))
        .groupBy(month_label("reporte").alias("anio_mes"))
        .agg(
            F.sum("n").cast("bigint").alias("filas"),
            F.coalesce(F.sum(F.when(F.col("retraso") > threshold_days, F.col("n"))), F.lit(0)).cast("bigint").alias("tardias"),
            F.max("retraso").alias("retraso_max"),
        )
    )


def municipality_name_conflicts(cases: DataFrame) -> DataFrame:
    """Folded municipality names carried by two or more normalized codes."""
    return (
        cases.select(
            fold_name("ciudad_municipio_nom").alias("nombre"),
            normalize_code("ciudad_municipio", MUNICIPALITY_WIDTH).alias("codigo"),
        )
        .where(F.col("nombre").isNotNull())
        .groupBy("nombre")
        .agg(F.countDistinct("codigo").alias("codigos"), _n().alias("casos"))
        .where(F.col("codigos") >= 2)
    )


def unparsed_date_values(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-NULL date texts that the date rule does not read, by column, with their frequency."""
    cols = columns or schemas.FEED_DATE_COLUMNS
    counted = (
        _unpivot(feed, cols, "columna", "texto")
        .where(F.col("texto").isNotNull())
        .groupBy("columna", "texto")
        .agg(_n().alias("filas"))
    )
    # The count, always above 0, keeps the filter from being pushed below the aggregate.
    return counted.where(F.when(F.col("filas") > 0, parse_feed_date("texto")).isNull())


def label_spelling_variants(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every spelling of each category label, with its folded form and row count."""
    cols = columns or schemas.FEED_LABEL_COLUMNS
    return (
        _unpivot(feed, cols, "columna", "valor")
        .groupBy("columna", "valor")
        .agg(_n().alias("filas"))
        .select("columna", "valor", fold_name("valor").alias("plegado"), "filas")
    )


def code_spellings(feed: DataFrame, column: str, width: int) -> DataFrame:
    """Each distinct non-NULL code text with its normalized form and row count."""
    return (
        feed.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(_n().alias("filas"))
        .select(column, normalize_code(column, width).alias("codigo"), "filas")
    )


def date_spellings(feed: DataFrame, column: str) -> DataFrame:
    """Each distinct non-NULL date text with the date it gives (or NULL) and row count."""
    return (
        feed.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(_n().alias("filas"))
        .select(column, parse_feed_date(column).alias("fecha"), "filas")
    )


# Validation -----------------------------------------------------------------

REASON_DATE = "fecha_reporte_invalida"
REASON_DEPARTMENT = "departamento_invalido"
REASON_MUNICIPALITY = "municipio_invalido"


def invalid_reason(report_date: F.Column | None = None) -> F.Column:
    """The first rule a feed row breaks, or NULL when it breaks none."""
    dep = normalize_code("departamento", DEPARTMENT_WIDTH)
    mun = normalize_code("ciudad_municipio", MUNICIPALITY_WIDTH)
    date = parse_feed_date("fecha_reporte_web") if report_date is None else report_date
    return (
        F.when(date.isNull(), F.lit(REASON_DATE))
        .when(dep.isNull() | ~is_digit_code(dep), F.lit(REASON_DEPARTMENT))
        .when(mun.isNull() | ~is_digit_code(mun), F.lit(REASON_MUNICIPALITY))
    )


@dataclass
class QuarantineResult:
    """Rows set aside with their reason, the rows that pass, and counts per reason."""

    quarantined: DataFrame
    passed: DataFrame
    counts: dict[str, int]


def quarantine(feed: DataFrame, quarantine_path: str) -> QuarantineResult:
    """Write failing feed rows with `motivo` to a table; the others pass on unchanged.

    The number of rows per reason is stored beside it, at `quarantine_path` + "-counts".
    """
    obs = Observation("quarantine")
    dated = with_feed_dates(feed, {"_fecha_reporte": "fecha_reporte_web"})
    flagged = dated.withColumn("motivo", invalid_reason(F.col("_fecha_reporte"))).drop("_fecha_reporte")
    failing = flagged.where(F.col("motivo").isNotNull()).observe(
        obs,
        _n().alias("total"),
        count_where(F.col("motivo") == REASON_DATE).alias(REASON_DATE),
        count_where(F.col("motivo") == REASON_DEPARTMENT).alias(REASON_DEPARTMENT),
        count_where(F.col("motivo") == REASON_MUNICIPALITY).alias(REASON_MUNICIPALITY),
    )
    failing.write.mode("overwrite").parquet(quarantine_path)
    spark = feed.sparkSession
    stored = spark.read.parquet(quarantine_path)
    counts = {k: int(v) for k, v in obs.get.items()}
    per_reason = spark.createDataFrame([(k, n) for k, n in counts.items() if k != "total"], "motivo string, filas long")
    per_reason.write.mode("overwrite").parquet(f"{quarantine_path}-counts")
    passed = flagged.where(F.col("motivo").isNull()).drop("motivo")
    return QuarantineResult(stored, passed, counts)


# Run metrics ----------------------------------------------------------------

STAGES = ["feed", "casos", "fecha_reporte_nula", "sin_poblacion", "base", "sin_capacidad", "recuperacion"]


def row_counts_by_stage(feed: DataFrame, population: KeyedDimension, capacity: KeyedDimension) -> DataFrame:
    """Row counts at each stage, so losses from parsing and joins are visible."""
    cases = attach(
        with_report_date(current_cases(feed, [*ANALYSIS_FEED_COLUMNS, "departamento"])),
        department_key(),
        population,
        ["codigo_departamento"],
    )
    joined = with_capacity(with_fecha(cases.withColumnRenamed("ciudad_municipio_nom", "nombre_municipio")), capacity)
    in_base = F.col("fecha").isNotNull()
    counts = joined.agg(
        _n().alias("casos"),
        count_where(F.col("fecha_reporte_web_date").isNull()).alias("fecha_reporte_nula"),
        count_where(F.col("codigo_departamento").isNull()).alias("sin_poblacion"),
        count_where(in_base).alias("base"),
        count_where(in_base & F.col(CAPACITY_MATCH).isNull()).alias("sin_capacidad"),
        count_where(F.col("_fecha_diagnostico").isNotNull() & F.col("_fecha_recuperado").isNotNull()).alias("recuperacion"),
    )
    entries = F.array(*[F.struct(F.lit(n).alias("etapa"), F.col(n).cast("bigint").alias("filas")) for n in STAGES[1:]])
    feed_count = feed.agg(_n().alias("filas")).select(F.lit("feed").alias("etapa"), "filas")
    return feed_count.unionByName(counts.select(F.inline(entries)))


def partition_counts(trusted: DataFrame) -> DataFrame:
    """Rows per stored (anio, mes, dia) partition, the NULL partition included."""
    return trusted.groupBy(*schemas.TRUSTED_PARTITIONS).agg(_n().alias("filas"))


# Report cross-checks --------------------------------------------------------


class ReportCheckError(AssertionError):
    """A published report disagrees with another."""


def report_invariant_checks(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per cross-check of the stored reports: its name and whether it holds."""
    r = {name: spark.read.parquet(paths[name]) for name in PUBLISHED}
    summary = r["resumen_ejecutivo"].select("total_casos", "total_fallecidos", "total_recuperados")

    def total(check: str, name: str, column: str, against: str) -> DataFrame:
        return r[name].agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("v")).select(
            F.lit(check).alias("chequeo"), "v", F.lit(against).alias("contra")
        )

    sum_specs = [
        ("suma_departamentos", "casos_por_departamento", "casos_totales", "total_casos"),
        ("suma_diaria", "tendencia_temporal", "casos_diarios", "total_casos"),
        ("suma_sexo", "distribucion_edad_sexo", "casos_totales", "total_casos"),
        ("suma_capacidad", "capacidad_hospitalaria", "casos_totales", "total_casos"),
        ("suma_mensual", "evolucion_mensual", "casos_totales", "total_casos"),
        ("fallecidos", "casos_por_departamento", "fallecidos", "total_fallecidos"),
        ("recuperados", "casos_por_departamento", "recuperados", "total_recuperados"),
    ]
    sums = total(*sum_specs[0])
    for spec in sum_specs[1:]:
        sums = sums.unionByName(total(*spec))
    long_summary = summary.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("contra"), F.col(c).alias("esperado")) for c in ["total_casos", "total_fallecidos", "total_recuperados"]]
            )
        )
    )
    sum_checks = sums.join(long_summary, "contra", "left").select(
        "chequeo", F.coalesce(F.col("v") == F.col("esperado"), F.lit(False)).alias("cumple")
    )

    top, cap = r["top_municipios"], r["capacidad_hospitalaria"]
    shared = ["casos_totales", "camas", "camas_uci", "casos_por_100_camas"]
    agree = F.lit(True)
    for c in shared:
        agree = agree & top[c].eqNullSafe(cap[c])
    matched = top.join(cap, top["municipio_nom"].eqNullSafe(cap["municipio_nom"]), "left").select(
        (cap["municipio_nom"].isNotNull() | top["municipio_nom"].isNull()).alias("found"), agree.alias("agree")
    )
    top_check = matched.agg(
        F.coalesce(F.bool_and(F.col("found") & F.col("agree")), F.lit(True)).alias("cumple")
    ).select(F.lit("top_en_capacidad").alias("chequeo"), "cumple")
    count_check = (
        top.agg(_n().alias("t"))
        .unionByName(cap.agg(F.least(_n(), F.lit(20)).alias("t")))
        .agg((F.min("t") == F.max("t")).alias("cumple"))
        .select(F.lit("top_20").alias("chequeo"), "cumple")
    )
    return sum_checks.unionByName(top_check).unionByName(count_check)


def check_report_invariants(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Evaluate the cross-checks and raise naming every failed one; returns the checks."""
    checks = report_invariant_checks(spark, paths)
    failed = [r["chequeo"] for r in checks.where(~F.col("cumple")).collect()]
    if failed:
        raise ReportCheckError(f"report checks failed: {failed}")
    return checks



def feed_text_shapes(feed: DataFrame) -> DataFrame:
    """Every shape of text in each text column (letters as `a`, digits as `9`), its rows and when it landed.

    Rows are counted per distinct text first, so each text is turned into its shape once.
    """
    names = [f.name for f in feed.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("columna"), F.col(n).alias("valor")) for n in names]))
    texts = feed.select("cargado_en", cells.alias("c")).groupBy("c.columna", "c.valor").agg(
        F.count("*").alias("n"), F.min("cargado_en").alias("primera"), F.max("cargado_en").alias("ultima")
    )
    shape = F.regexp_replace("valor", r"[\p{L}\p{M}]+", "a")
    shape = F.regexp_replace(F.regexp_replace(shape, r"\p{Nd}+", "9"), r"\p{IsWhite_Space}+", " ")
    return texts.groupBy("columna", shape.alias("forma")).agg(
        F.sum("n").alias("filas"), F.min("primera").alias("primera_carga"), F.max("ultima").alias("ultima_carga")
    )


def nowcast_daily_cases(feed: DataFrame, day: str = "2022-01-15") -> DataFrame:
    """Cases per report date as known on `day`, as expected once late landings are in, and as they ended.

    For each delay k, the growth from k - 1 to k days is taken over the dates that are old enough. A case
    counts in the divisor of every k from its delay + 1 to its date's age, so it is added at the first and
    taken off after the last; a running sum over the delays gives all divisors.
    """
    first = feed.groupBy("id_de_caso").agg(F.min_by("fecha_reporte_web", "cargado_en").alias("texto"), F.min("cargado_en").alias("carga"))
    texts = first.groupBy("texto", utc_date("carga").alias("carga")).agg(F.count("*").alias("n"))
    dated = with_feed_dates(texts, {"fecha": "texto"}).where("fecha is not null")
    age, delay = F.datediff(F.lit(day).cast("date"), "fecha"), F.greatest(F.datediff("carga", "fecha"), F.lit(0))
    counts = dated.groupBy("fecha", age.alias("edad"), delay.alias("demora")).agg(F.sum("n").alias("n")).where("edad >= 0")

    steps = counts.selectExpr(
        """inline(array(
            struct(demora as k, if(demora between 1 and edad, n, 0L) as llegados, 0L as cambio),
            struct(demora + 1 as k, 0L as llegados, if(demora < edad, n, 0L) as cambio),
            struct(edad + 1 as k, 0L as llegados, if(demora < edad, -n, 0L) as cambio)))"""
    ).groupBy("k").agg(F.sum("llegados").alias("llegados"), F.sum("cambio").alias("cambio"))
    known = F.sum("cambio").over(Window.orderBy("k"))
    growth = steps.select("k", F.when(known > 0, 1 + F.col("llegados") / known).otherwise(1.0).alias("factor"))
    growth = growth.select("k", F.product("factor").over(Window.orderBy(F.desc("k"))).alias("factor"))

    days = counts.groupBy("fecha", (F.col("edad") + 1).alias("k")).agg(
        F.sum(F.expr("if(demora <= edad, n, 0L)")).alias("casos_conocidos"), F.sum("n").alias("casos_finales")
    )
    expected = (F.col("casos_conocidos") * F.col("factor")).alias("casos_esperados")
    return days.join(growth, "k").select("fecha", "casos_conocidos", expected, "casos_finales")
