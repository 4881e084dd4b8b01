"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds `casos_feed`, `poblacion_departamento`, `capacidad_municipio`
and `alias_municipio` as Parquet (`<name>.parquet`). Every job reads the whole
tables and returns a DataFrame; jobs that store tables write them to a fresh
folder under the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.operators.changes import column_changes
from casoflow.operators.dimensions import attach, capacity_dimension, population_dimension
from casoflow.plans import bulletin, history, incremental, municipalities, quality, reports, spread, summaries, waves
from casoflow.plans.base import analysis_base as build_base
from casoflow.plans.base import base_with_match
from casoflow.plans.publish import publish_reports as publish
from casoflow.plans.publish import run_daily, store_report, table_counts, write_table
from casoflow.plans.trusted import (
    ANALYSIS_FEED_COLUMNS,
    POPULATION_COLUMNS,
    analysis_input,
    current_cases,
    department_key,
    read_trusted,
    run_trusted,
    trusted_projection,
    with_report_date,
)
from casoflow.sources.tables import read_aliases, read_capacity, read_feed, read_population
from casoflow.workspace import new_location


def _with_population(spark: SparkSession, folder: str) -> DataFrame:
    """Current cases with their report date, outcome and department population."""
    cases = _cases(spark, folder, "fecha_reporte_web", "departamento", "estado")
    population = population_dimension(read_population(spark, folder))
    return attach(with_report_date(cases), department_key(), population, POPULATION_COLUMNS)


def _analysis_input(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cases = current_cases(read_feed(spark, folder), [*ANALYSIS_FEED_COLUMNS, *extra])
    return analysis_input(cases)


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return build_base(_analysis_input(spark, folder), read_capacity(spark, folder), read_aliases(spark, folder))


def _base_with(spark: SparkSession, folder: str, extra: tuple[str, ...]) -> DataFrame:
    dim = capacity_dimension(read_capacity(spark, folder), read_aliases(spark, folder))
    return base_with_match(_analysis_input(spark, folder, extra), dim, extra)


def _stored_report(spark: SparkSession, folder: str, report: str) -> DataFrame:
    return store_report(_base(spark, folder), report, new_location(spark, report))


def _cases(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return current_cases(read_feed(spark, folder), list(columns))


#: Landing days that the case-state job merges one by one.
SINGLE_DAYS = 5
#: The landing time (UTC) that parts the two trusted tables compared by default.
COMPARED_FROM = "2022-02-01T00:00:00Z"
#: The day on which outcomes are looked at by default: amid a wave, with many cases open.
OUTCOMES_ON = "2022-01-15"


# Pipeline stages ---------------------------------------------------------------


def trusted_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trusted table and return it as read back from storage."""
    path = new_location(spark, "trusted")
    run_trusted(spark, read_feed(spark, folder), read_population(spark, folder), path)
    return read_trusted(spark, path)


def analysis_base(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis base over the current cases."""
    return _base(spark, folder)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight reports; one row per report with its stored row count."""
    paths = publish(_base(spark, folder), new_location(spark, "reports"))
    return table_counts(spark, paths, "reporte", "filas")


def feed_to_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run; one row per stored table with its row count."""
    paths = run_daily(
        spark,
        read_feed(spark, folder),
        read_population(spark, folder),
        read_capacity(spark, folder),
        read_aliases(spark, folder),
        new_location(spark, "trusted"),
        new_location(spark, "reports"),
    )
    return table_counts(spark, paths, "tabla", "filas")


def trusted_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored report-date partition of a freshly written trusted table."""
    path = new_location(spark, "trusted")
    run_trusted(spark, read_feed(spark, folder), read_population(spark, folder), path)
    return quality.partition_counts(read_trusted(spark, path))


# Reports -----------------------------------------------------------------------


def casos_por_departamento(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and recoveries by department, most cases first."""
    return _stored_report(spark, folder, "casos_por_departamento")


def tendencia_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cases with their moving average."""
    return _stored_report(spark, folder, "tendencia_temporal")


def distribucion_edad_sexo(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and mean age by recorded sex."""
    return _stored_report(spark, folder, "distribucion_edad_sexo")


def top_municipios(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 municipalities with most cases."""
    return _stored_report(spark, folder, "top_municipios")


def capacidad_hospitalaria(spark: SparkSession, folder: str) -> DataFrame:
    """Beds and cases per 100 beds by municipality."""
    return _stored_report(spark, folder, "capacidad_hospitalaria")


def evolucion_mensual(spark: SparkSession, folder: str) -> DataFrame:
    """Cases, deaths and recoveries by month and department."""
    return _stored_report(spark, folder, "evolucion_mensual")


def analisis_recuperacion(spark: SparkSession, folder: str) -> DataFrame:
    """Days from diagnosis to recovery: count, mean and median."""
    return _stored_report(spark, folder, "analisis_recuperacion")


def resumen_ejecutivo(spark: SparkSession, folder: str) -> DataFrame:
    """Total cases, deaths and recoveries."""
    return _stored_report(spark, folder, "resumen_ejecutivo")


def daily_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_cases_by_department(_base(spark, folder))


def cumulative_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_cases_by_department(_base(spark, folder))


def active_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_cases_by_department(_base_with(spark, folder, ("fecha_muerte",)))


def recovery_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recovery_by_department(_base(spark, folder))


def approx_recovery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_recovery_quantiles(_base(spark, folder))


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_band_distribution(_base_with(spark, folder, ("unidad_medida",)))


def case_fatality_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.case_fatality_by_age_band(_base_with(spark, folder, ("unidad_medida",)))


def incidence_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    return quality.incidence_per_100k(_with_population(spark, folder))


def weekly_incidence_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return quality.weekly_incidence_by_department(_with_population(spark, folder))


def daily_deaths_by_death_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_deaths_by_death_date(_cases(spark, folder, "estado", "fecha_muerte"))


def reporting_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reporting_delay_by_month(_cases(spark, folder, "fecha_inicio_sintomas", "fecha_reporte_web"))


def mortality_by_municipality_code(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mortality_by_municipality_code(_cases(spark, folder, "ciudad_municipio", "estado"))


def imported_cases_by_country(spark: SparkSession, folder: str) -> DataFrame:
    cases = _cases(spark, folder, "fuente_tipo_contagio", "pais_viajo_1_cod", "estado")
    return quality.imported_cases_by_country(cases)


def hospital_load_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hospital_load_by_department(_cases(spark, folder, "departamento_nom", "ubicacion"))


def approx_distinct_cases_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_cases_by_department(read_feed(spark, folder))


# Data quality ------------------------------------------------------------------


def unmatched_population_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_population_codes(
        _cases(spark, folder, "departamento", "departamento_nom"), population_dimension(read_population(spark, folder))
    )


def unmatched_capacity_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_capacity_names(_base_with(spark, folder, ()))


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(read_feed(spark, folder), schemas.FEED)


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(read_feed(spark, folder))


def dedupe_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_rows(read_feed(spark, folder))


def case_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.case_version_history(read_feed(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arriving_rows(read_feed(spark, folder))


def municipality_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.municipality_name_conflicts(_cases(spark, folder, "ciudad_municipio_nom", "ciudad_municipio"))


def unparsed_date_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparsed_date_values(read_feed(spark, folder))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_spelling_variants(read_feed(spark, folder))


def quarantine_invalid_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and return the rows set aside, with their reason."""
    result = quality.quarantine(read_feed(spark, folder), new_location(spark, "quarantine"))
    return result.quarantined.select("id_de_caso", "cargado_en", "motivo")


def row_counts_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    population = population_dimension(read_population(spark, folder))
    capacity = capacity_dimension(read_capacity(spark, folder), read_aliases(spark, folder))
    return quality.row_counts_by_stage(feed, population, capacity)


def report_invariants_check(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports, then cross-check the stored tables; fails if a check fails."""
    paths = publish(_base(spark, folder), new_location(spark, "reports"))
    return quality.check_report_invariants(spark, paths)


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_key_check(
        read_population(spark, folder), read_capacity(spark, folder), read_aliases(spark, folder)
    )


def normalize_department_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.code_spellings(read_feed(spark, folder), "departamento", 2)


def normalize_municipality_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.code_spellings(read_feed(spark, folder), "ciudad_municipio", 5)


def parse_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_spellings(read_feed(spark, folder), "fecha_reporte_web")


def population_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return quality.population_left_join(
        read_feed(spark, folder), population_dimension(read_population(spark, folder))
    )


def capacity_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return quality.capacity_left_join(
        read_feed(spark, folder), capacity_dimension(read_capacity(spark, folder), read_aliases(spark, folder))
    )



# Incremental runs ----------------------------------------------------------------


def _late_cut(feed):
    """A cut time with about a fifth of the feed landed at or after it."""
    micros = feed.agg(F.percentile_approx(F.unix_micros("cargado_en"), 0.8, 1000).alias("m")).first()["m"]
    return F.timestamp_micros(F.lit(micros))


def replace_trusted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted built from earlier landings, then refreshed in place with the later ones."""
    feed = read_feed(spark, folder)
    path = new_location(spark, "trusted")
    incremental.replace_trusted_days(spark, feed, read_population(spark, folder), path, _late_cut(feed))
    return read_trusted(spark, path)


def upsert_case_state(spark: SparkSession, folder: str) -> DataFrame:
    """The case state after merging the feed: its last landing days one by one, all earlier ones at once."""
    path = new_location(spark, "case-state")
    incremental.merge_day_by_day(read_feed(spark, folder), path, SINGLE_DAYS)
    return incremental.case_state(spark, path)


def feed_text_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_text_shapes(read_feed(spark, folder))


def nowcast_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nowcast_daily_cases(read_feed(spark, folder))


# Bulletins, municipalities and history ---------------------------------------------


def daily_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    return bulletin.daily_bulletin(read_feed(spark, folder))


def municipality_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the municipality table, replacing it, and return it as read back."""
    cases = _cases(spark, folder, *ANALYSIS_FEED_COLUMNS, "ciudad_municipio")
    capacity = capacity_dimension(read_capacity(spark, folder), read_aliases(spark, folder))
    path = new_location(spark, "municipalities")
    write_table(municipalities.municipality_dimension(cases, capacity), path)
    return spark.read.parquet(path)


def capacity_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    unmatched = quality.unmatched_capacity_names(_base_with(spark, folder, ()))
    return municipalities.capacity_suggestions(unmatched, read_capacity(spark, folder), read_aliases(spark, folder))


def case_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each case with the time it held, and return the stored versions."""
    path = new_location(spark, "case-versions")
    history.store_versions(read_feed(spark, folder), path)
    return history.read_versions(spark, path)


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = new_location(spark, name)
    write_table(table, path)
    return spark.read.parquet(path)


def wave_onsets_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return waves.wave_onsets_by_department(_base(spark, folder))


def recovery_medians_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly recovery times, then answer every run of months from them."""
    return summaries.recovery_by_period(_stored(spark, summaries.recovery_summaries(_base(spark, folder)), "recovery-months"))


def distinct_cases_by_landing_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly sketches of landed cases, then answer every run of months from them."""
    return summaries.distinct_cases_by_period(_stored(spark, summaries.landing_summaries(read_feed(spark, folder)), "landing-months"))


def reproduction_number_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return spread.reproduction_number_by_department(_base(spark, folder))


def outcome_curves_by_age_band(spark: SparkSession, folder: str, day: str = OUTCOMES_ON) -> DataFrame:
    base = _base_with(spark, folder, ("fecha_muerte", "unidad_medida"))
    return spread.outcome_curves_by_age_band(base, F.lit(day).cast("date"))


def trusted_change_report(spark: SparkSession, folder: str, landed_from: str = COMPARED_FROM) -> DataFrame:
    """What the feed rows landed from a given time on change in each column of the trusted table."""
    feed, population = read_feed(spark, folder), population_dimension(read_population(spark, folder))
    earlier = feed.where(F.col("cargado_en") < F.lit(landed_from).cast("timestamp"))
    old, new = (trusted_projection(current_cases(rows), population) for rows in (earlier, feed))
    return column_changes(old, new, "id_de_caso", null_keys=False)
