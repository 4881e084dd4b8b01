"""Physical plans: broadcast dimensions, top-k, no Python in the reports, pruned scans."""

from __future__ import annotations

import pytest

from casoflow import jobs
from casoflow.plans import reports
from casoflow.plans.history import case_versions
from casoflow.plans.trusted import current_cases
from casoflow.sources.tables import read_feed

REPORTS = [
    "casos_por_departamento", "tendencia_temporal", "distribucion_edad_sexo", "top_municipios",
    "capacidad_hospitalaria", "evolucion_mensual", "analisis_recuperacion", "resumen_ejecutivo",
]


def report(spark, folder, name):
    """The report as it is computed, before it is stored."""
    return getattr(reports, name)(jobs.analysis_base(spark, folder))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf0001, name):
    text = plan(report(spark, sf0001, name))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dimensions_are_broadcast(spark, sf0001):
    text = plan(jobs.analysis_base(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    text = plan(jobs.population_left_join(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_top_k_is_a_bounded_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(report(spark, sf0001, "top_municipios"))


def test_reports_read_only_needed_columns(spark, sf0001):
    text = plan(report(spark, sf0001, "casos_por_departamento"))
    scan = [line for line in text.splitlines() if "casos_feed" in line and "FileScan" in line][0]
    for unused in ["nom_grupo_", "pais_viajo_1_nom", "tipo_recuperacion", "fecha_muerte"]:
        assert unused not in scan


def test_current_state_takes_one_scan_and_a_partial_aggregate(spark, sf0001):
    text = plan(jobs.analysis_base(spark, sf0001))
    # No window keyed by case: each task keeps one row per case before the shuffle.
    assert "Window" not in text
    assert "partial_max_by" in text
    assert sum("FileScan" in line and "casos_feed" in line for line in text.splitlines()) == 1


def test_date_texts_are_parsed_once_per_different_text(spark, sf0001):
    for job in (jobs.unparsed_date_values, jobs.late_arriving_rows):
        lines = plan(job(spark, sf0001)).splitlines()
        parsing = [i for i, line in enumerate(lines) if "make_timestamp" in line.lower()]
        counting = [i for i, line in enumerate(lines) if "partial_count" in line]
        assert parsing and max(parsing) < min(counting)


def test_repartitioning_changes_no_exact_result(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, jobs.casos_por_departamento(spark, sf0001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, jobs.casos_por_departamento(spark, sf0001).collect()), key=str)
    assert a == b


def moves_of_whole_rows(df) -> int:
    """Shuffles by case in a plan."""
    return sum("Exchange hashpartitioning(id_de_caso" in line for line in plan(df).splitlines())


def test_feed_rows_move_before_they_are_sorted(spark, sf0001):
    lines = plan(current_cases(read_feed(spark, sf0001))).splitlines()
    moved = next(i for i, line in enumerate(lines) if "Exchange" in line)
    # Plans list the last step first.
    assert all(i < moved for i, line in enumerate(lines) if "Sort" in line or "Aggregate" in line)


@pytest.mark.parametrize("job", [jobs.duplicate_feed_rows, jobs.dedupe_feed_rows, jobs.case_version_history])
def test_equal_feed_rows_meet_in_one_move(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert moves_of_whole_rows(job(spark, sf0001)) == text.count("Exchange") == 1


def test_versions_and_changes_move_each_feed_row_once(spark, sf0001):
    assert plan(case_versions(read_feed(spark, sf0001))).count("Exchange") == 1
    changes = jobs.trusted_change_report(spark, sf0001)
    assert moves_of_whole_rows(changes) == 2
    assert "Exchange hashpartitioning(coalesce" not in plan(changes)
