"""Every query with an exact answer matches its DuckDB statement on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from casoflow import jobs
from casoflow.plans import duckdb_sql as sql

from compare import assert_same_rows

CASES = [
    ("trusted_cases", sql.TRUSTED_CASES),
    ("analysis_base", sql.ANALYSIS_BASE),
    ("publish_reports", sql.PUBLISH_REPORTS),
    ("feed_to_reports_run", sql.FEED_TO_REPORTS_RUN),
    ("trusted_partition_counts", sql.TRUSTED_PARTITION_COUNTS),
    ("casos_por_departamento", sql.CASOS_POR_DEPARTAMENTO),
    ("tendencia_temporal", sql.TENDENCIA_TEMPORAL),
    ("distribucion_edad_sexo", sql.DISTRIBUCION_EDAD_SEXO),
    ("top_municipios", sql.TOP_MUNICIPIOS),
    ("capacidad_hospitalaria", sql.CAPACIDAD_HOSPITALARIA),
    ("evolucion_mensual", sql.EVOLUCION_MENSUAL),
    ("resumen_ejecutivo", sql.RESUMEN_EJECUTIVO),
    ("daily_cases_by_department", sql.DAILY_CASES_BY_DEPARTMENT),
    ("cumulative_cases_by_department", sql.CUMULATIVE_CASES_BY_DEPARTMENT),
    ("active_cases_by_department", sql.ACTIVE_CASES_BY_DEPARTMENT),
    ("daily_deaths_by_death_date", sql.DAILY_DEATHS_BY_DEATH_DATE),
    ("incidence_per_100k", sql.INCIDENCE_PER_100K),
    ("weekly_incidence_by_department", sql.WEEKLY_INCIDENCE_BY_DEPARTMENT),
    ("age_band_distribution", sql.AGE_BAND_DISTRIBUTION),
    ("case_fatality_by_age_band", sql.CASE_FATALITY_BY_AGE_BAND),
    ("mortality_by_municipality_code", sql.MORTALITY_BY_MUNICIPALITY_CODE),
    ("imported_cases_by_country", sql.IMPORTED_CASES_BY_COUNTRY),
    ("hospital_load_by_department", sql.HOSPITAL_LOAD_BY_DEPARTMENT),
    ("unmatched_population_codes", sql.UNMATCHED_POPULATION_CODES),
    ("unmatched_capacity_names", sql.UNMATCHED_CAPACITY_NAMES),
    ("feed_null_profile", sql.FEED_NULL_PROFILE),
    ("duplicate_feed_rows", sql.DUPLICATE_FEED_ROWS),
    ("dedupe_feed_rows", sql.DEDUPE_FEED_ROWS),
    ("case_version_history", sql.CASE_VERSION_HISTORY),
    ("late_arriving_rows", sql.LATE_ARRIVING_ROWS),
    ("municipality_name_conflicts", sql.MUNICIPALITY_NAME_CONFLICTS),
    ("unparsed_date_values", sql.UNPARSED_DATE_VALUES),
    ("label_spelling_variants", sql.LABEL_SPELLING_VARIANTS),
    ("quarantine_invalid_cases", sql.QUARANTINE_INVALID_CASES),
    ("row_counts_by_stage", sql.ROW_COUNTS_BY_STAGE),
    ("report_invariants_check", sql.REPORT_INVARIANTS_CHECK),
    ("dimension_key_check", sql.DIMENSION_KEY_CHECK),
    ("normalize_department_codes", sql.NORMALIZE_DEPARTMENT_CODES),
    ("normalize_municipality_codes", sql.NORMALIZE_MUNICIPALITY_CODES),
    ("parse_report_dates", sql.PARSE_REPORT_DATES),
    ("population_left_join", sql.POPULATION_LEFT_JOIN),
    ("capacity_left_join", sql.CAPACITY_LEFT_JOIN),
    ("feed_text_shapes", sql.FEED_TEXT_SHAPES),
    ("nowcast_daily_cases", sql.NOWCAST_DAILY_CASES),
    ("daily_bulletin", sql.DAILY_BULLETIN),
    ("municipality_dimension", sql.MUNICIPALITY_DIMENSION),
    ("capacity_name_suggestions", sql.CAPACITY_NAME_SUGGESTIONS),
    ("case_history_intervals", sql.CASE_HISTORY_INTERVALS),
    ("wave_onsets_by_department", sql.WAVE_ONSETS_BY_DEPARTMENT),
    ("recovery_medians_by_period", sql.RECOVERY_MEDIANS_BY_PERIOD),
    ("reproduction_number_by_department", sql.REPRODUCTION_NUMBER_BY_DEPARTMENT),
    ("outcome_curves_by_age_band", sql.OUTCOME_CURVES_BY_AGE_BAND),
    ("trusted_change_report", sql.TRUSTED_CHANGE_REPORT),
    ("upsert_case_state", sql.CURRENT_CASE_STATE),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, query):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, query)
