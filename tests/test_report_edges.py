"""Report semantics on small hand-written analysis bases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from casoflow import schemas
from casoflow.plans import reports

D = dt.date


def base(spark, rows):
    """Analysis-base rows from dicts; missing columns are NULL."""
    cols = schemas.ANALYSIS_BASE_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ANALYSIS_BASE)


def day_rows(counts):
    rows, i = [], 0
    for day, n in counts:
        for _ in range(n):
            i += 1
            rows.append({"id_de_caso": i, "fecha": day, "departamento_nom": "A"})
    return rows


def test_moving_average_spans_rows_not_days(spark):
    df = base(spark, day_rows([(D(2021, 1, 1), 10), (D(2021, 1, 20), 20)]))
    got = [(r["fecha"], r["casos_diarios"], r["promedio_movil_7d"]) for r in reports.tendencia_temporal(df).collect()]
    assert got == [(D(2021, 1, 1), 10, 10.0), (D(2021, 1, 20), 20, 15.0)]


def test_moving_average_frame_edge(spark):
    df = base(spark, day_rows([(D(2021, 1, i), i) for i in range(1, 9)]))
    got = reports.tendencia_temporal(df).collect()
    assert got[-1]["promedio_movil_7d"] == 5.0
    assert [r["promedio_movil_7d"] for r in got[:3]] == [1.0, 1.5, 2.0]


def test_median_never_interpolates_and_negatives_kept(spark):
    start = D(2021, 1, 10)
    rows = [
        {"id_de_caso": i, "fecha": start, "fecha_diagnostico": start, "fecha_recuperado": start + dt.timedelta(days=d)}
        for i, d in enumerate([1, 2, 3, 10, -2, -2], start=1)
    ][:4]
    r = reports.analisis_recuperacion(base(spark, rows)).first()
    assert (r["n_registros"], r["promedio_dias"], r["mediana_dias"]) == (4, 4.0, 2)
    neg = [{"id_de_caso": 1, "fecha": start, "fecha_diagnostico": start, "fecha_recuperado": start - dt.timedelta(days=2)}]
    assert reports.analisis_recuperacion(base(spark, neg)).first()["promedio_dias"] == -2.0


def test_status_spellings_are_exact(spark):
    rows = [
        {"id_de_caso": 1, "fecha": D(2021, 1, 1), "estado": "FALLECIDO", "recuperado": "RECUPERADO"},
        {"id_de_caso": 2, "fecha": D(2021, 1, 1), "estado": "Fallecido", "recuperado": "Recuperado"},
        {"id_de_caso": 3, "fecha": D(2021, 1, 1), "estado": None, "recuperado": None},
    ]
    r = reports.resumen_ejecutivo(base(spark, rows)).first()
    assert (r["total_casos"], r["total_fallecidos"], r["total_recuperados"]) == (3, 1, 1)


def test_top_cut_breaks_ties_by_name(spark):
    rows = [{"id_de_caso": i, "fecha": D(2021, 1, 1), "municipio_nom": f"M{i:02d}"} for i in range(21, 0, -1)]
    rows.append({"id_de_caso": 99, "fecha": D(2021, 1, 1), "municipio_nom": None})
    got = [r["municipio_nom"] for r in reports.top_municipios(base(spark, rows)).collect()]
    assert got == [f"M{i:02d}" for i in range(1, 21)]


def test_bed_guard(spark):
    rows = [
        {"id_de_caso": 1, "fecha": D(2021, 1, 1), "municipio_nom": "A", "camas": 0},
        {"id_de_caso": 2, "fecha": D(2021, 1, 1), "municipio_nom": "B", "camas": -1},
        {"id_de_caso": 3, "fecha": D(2021, 1, 1), "municipio_nom": "C", "camas": None},
        {"id_de_caso": 4, "fecha": D(2021, 1, 1), "municipio_nom": "D", "camas": 200, "camas_uci": 9},
    ]
    got = {r["municipio_nom"]: r["casos_por_100_camas"] for r in reports.capacidad_hospitalaria(base(spark, rows)).collect()}
    assert got == {"A": None, "B": None, "C": None, "D": 0.5}


def test_empty_input(spark):
    empty = base(spark, [])
    for name in ["casos_por_departamento", "tendencia_temporal", "distribucion_edad_sexo", "top_municipios",
                 "capacidad_hospitalaria", "evolucion_mensual"]:
        assert getattr(reports, name)(empty).count() == 0, name
    assert tuple(reports.analisis_recuperacion(empty).first()) == (0, None, None)
    assert tuple(reports.resumen_ejecutivo(empty).first()) == (0, 0, 0, None)


def test_sorted_reports_are_ordered(spark, sf001):
    from casoflow import jobs

    r1 = [r["casos_totales"] for r in jobs.casos_por_departamento(spark, sf001).collect()]
    assert r1 == sorted(r1, reverse=True)
    r6 = [(r["anio_mes"], r["departamento_nom"]) for r in jobs.evolucion_mensual(spark, sf001).collect()]
    key = [(a, (b is not None, b or "")) for a, b in r6]
    assert key == sorted(key)
    r2 = [r["fecha"] for r in jobs.tendencia_temporal(spark, sf001).collect()]
    assert r2 == sorted(r2)
