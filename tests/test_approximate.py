"""Approximate results checked against exact ranks and counts computed in DuckDB."""

from __future__ import annotations

import math

from casoflow import jobs
from casoflow.plans import duckdb_sql as sql

from compare import duckdb_rows

DIAS = sql._BASE_WITH + """SELECT departamento_nom, CAST(fecha_recuperado - fecha_diagnostico AS INTEGER) AS dias
FROM base WHERE fecha_diagnostico IS NOT NULL AND fecha_recuperado IS NOT NULL"""

DEMORA = f"""WITH {sql.CURRENT}
SELECT strftime({sql.date_rule('fecha_reporte_web')}, '%Y-%m') AS anio_mes,
  CAST({sql.date_rule('fecha_reporte_web')} - {sql.date_rule('fecha_inicio_sintomas')} AS INTEGER) AS dias
FROM cur WHERE {sql.date_rule('fecha_reporte_web')} IS NOT NULL AND {sql.date_rule('fecha_inicio_sintomas')} IS NOT NULL"""


def within_rank(values: list[int], got: int, q: float) -> bool:
    """True when got is a value whose ascending rank is within n/10,000 of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    slack = n / 10_000
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack + 1e-9 for r in ranks)


def _groups(rows):
    out: dict = {}
    for k, v in rows:
        out.setdefault(k, []).append(v)
    return out


def test_recovery_median_and_quantiles(spark, sf001):
    values = [v for _, v in duckdb_rows(sf001, DIAS)[1]]
    r = jobs.analisis_recuperacion(spark, sf001).first()
    assert r["n_registros"] == len(values)
    assert abs(r["promedio_dias"] - sum(values) / len(values)) < 1e-9
    assert within_rank(values, r["mediana_dias"], 0.5)
    q = jobs.approx_recovery_quantiles(spark, sf001).first()
    assert q["n"] == len(values)
    for name, frac in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
        assert within_rank(values, q[name], frac), name


def test_recovery_by_department(spark, sf001):
    groups = _groups(duckdb_rows(sf001, DIAS)[1])
    got = {r["departamento_nom"]: r for r in jobs.recovery_by_department(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["n_registros"] == len(vals)
        assert within_rank(vals, got[k]["mediana_dias"], 0.5), k
    total = jobs.analisis_recuperacion(spark, sf001).first()["n_registros"]
    assert sum(r["n_registros"] for r in got.values()) == total


def test_reporting_delay(spark, sf001):
    groups = _groups(duckdb_rows(sf001, DEMORA)[1])
    got = {r["anio_mes"]: r for r in jobs.reporting_delay_by_month(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["n"] == len(vals)
        assert abs(got[k]["promedio"] - sum(vals) / len(vals)) < 1e-9
        assert within_rank(vals, got[k]["mediana"], 0.5), k


def test_approx_distinct_within_bounds(spark, sf001):
    exact = dict(duckdb_rows(sf001, "SELECT departamento_nom, count(DISTINCT id_de_caso) FROM casos_feed GROUP BY 1")[1])
    got = {r["departamento_nom"]: r["casos_aprox"] for r in jobs.approx_distinct_cases_by_department(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(v > 0 for v in got.values())


def test_empty_quantiles(spark, sf001):
    from casoflow.plans import reports

    base = jobs.analysis_base(spark, sf001).limit(0)
    assert tuple(reports.approx_recovery_quantiles(base).first()) == (0, None, None, None, None)
