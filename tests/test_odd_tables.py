"""The odd copy of the tables: NULLs, repeated rows, repeated keys and ties on the landing time."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casoflow import jobs
from casoflow.operators.snapshot import latest_per_key
from casoflow.plans import duckdb_sql as sql
from casoflow.plans.trusted import current_cases
from casoflow.sources.tables import read_feed

from compare import assert_same_rows

# Jobs over every landed row do not depend on which of two tied rows is current.
FEED_LEVEL = [
    ("feed_null_profile", sql.FEED_NULL_PROFILE),
    ("duplicate_feed_rows", sql.DUPLICATE_FEED_ROWS),
    ("dedupe_feed_rows", sql.DEDUPE_FEED_ROWS),
    ("late_arriving_rows", sql.LATE_ARRIVING_ROWS),
    ("unparsed_date_values", sql.UNPARSED_DATE_VALUES),
    ("label_spelling_variants", sql.LABEL_SPELLING_VARIANTS),
    ("quarantine_invalid_cases", sql.QUARANTINE_INVALID_CASES),
    ("dimension_key_check", sql.DIMENSION_KEY_CHECK),
    ("normalize_department_codes", sql.NORMALIZE_DEPARTMENT_CODES),
    ("normalize_municipality_codes", sql.NORMALIZE_MUNICIPALITY_CODES),
    ("parse_report_dates", sql.PARSE_REPORT_DATES),
    ("population_left_join", sql.POPULATION_LEFT_JOIN),
    ("capacity_left_join", sql.CAPACITY_LEFT_JOIN),
]


@pytest.mark.parametrize("name,query", FEED_LEVEL, ids=[c[0] for c in FEED_LEVEL])
def test_feed_level_jobs_match_sql(spark, odd, name, query):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, query)


def test_current_state_has_one_row_per_case(spark, odd):
    feed = read_feed(spark, odd)
    trusted = jobs.trusted_cases(spark, odd)
    assert trusted.count() == feed.select("id_de_caso").distinct().count()
    assert trusted.groupBy("id_de_caso").count().where("count > 1").count() == 0


def test_current_state_is_a_latest_row(spark, odd):
    feed = read_feed(spark, odd)
    latest = feed.groupBy("id_de_caso").agg(F.max("cargado_en").alias("m"))
    cur = current_cases(feed)
    joined = cur.join(latest, "id_de_caso")
    assert joined.where(F.col("cargado_en") != F.col("m")).count() == 0
    assert cur.subtract(feed).count() == 0


def test_report_sums_agree(spark, odd):
    total = jobs.resumen_ejecutivo(spark, odd).first()
    dep = jobs.casos_por_departamento(spark, odd).agg(F.sum("casos_totales"), F.sum("fallecidos"), F.sum("recuperados")).first()
    assert tuple(dep) == (total["total_casos"], total["total_fallecidos"], total["total_recuperados"])
    assert jobs.report_invariants_check(spark, odd).where("NOT cumple").count() == 0


def test_last_bulletin_equals_the_department_report(spark, odd):
    bulletin = jobs.daily_bulletin(spark, odd)
    last = bulletin.where(F.col("fecha_carga") == F.lit(bulletin.agg(F.max("fecha_carga")).first()[0]))
    totals = {tuple(r) for r in last.select("departamento_nom", "casos_totales", "fallecidos_totales", "recuperados_totales").collect()}
    report = jobs.casos_por_departamento(spark, odd).drop("tasa_mortalidad")
    assert totals == {tuple(r) for r in report.collect()}


@pytest.fixture(scope="module")
def untied(spark, odd):
    """The odd tables with one row per case and landing time, so that each case has one latest row."""
    folder = tempfile.mkdtemp(prefix="casoflow-test-")
    for name in ("poblacion_departamento", "capacidad_municipio", "alias_municipio"):
        shutil.copy(f"{odd}/{name}.parquet", folder)
    feed = latest_per_key(spark.read.parquet(f"{odd}/casos_feed.parquet"), ["id_de_caso", "cargado_en"])
    pq.write_table(feed.toArrow(), f"{folder}/casos_feed.parquet")
    return folder


@pytest.mark.parametrize("name", ["reproduction_number_by_department", "outcome_curves_by_age_band", "trusted_change_report"])
def test_jobs_on_current_cases_match_sql_without_ties(spark, untied, name):
    assert_same_rows(getattr(jobs, name)(spark, untied), untied, getattr(sql, name.upper()))
