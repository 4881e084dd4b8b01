"""Small made-up feeds with known answers: the bulletin, case versions, municipalities and name suggestions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.operators.dimensions import capacity_dimension
from casoflow.plans.bulletin import daily_bulletin
from casoflow.plans.history import case_versions, cases_as_of, read_versions, store_versions
from casoflow.plans.municipalities import capacity_suggestions, municipality_dimension
from casoflow.plans.summaries import distinct_cases_by_period, landing_summaries
from casoflow.plans.trusted import current_cases
from casoflow.plans.waves import wave_onsets_by_department
from casoflow.sources.tables import read_feed


def day(n, hour=0):
    return dt.datetime(2021, 1, n, hour)


def feed_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FEED_COLUMNS) for r in rows], schemas.FEED)


def test_bulletin_counts_new_cases_and_corrections(spark):
    report = {"fecha_reporte_web": "2021-01-01"}
    feed = feed_rows(spark, [
        {"id_de_caso": 1, "departamento_nom": "A", "cargado_en": day(1), **report},
        {"id_de_caso": 2, "departamento_nom": "A", "cargado_en": day(1), **report},
        # Without a date a case doesn't count yet; its day still has a bulletin for the others.
        {"id_de_caso": 3, "departamento_nom": "B", "cargado_en": day(3)},
        # Case 1 dies, is sent again, and case 2 turns out to belong to another department.
        {"id_de_caso": 1, "departamento_nom": "A", "estado": "FALLECIDO", "cargado_en": day(5, 1), **report},
        {"id_de_caso": 1, "departamento_nom": "A", "cargado_en": day(5), **report},
        {"id_de_caso": 1, "departamento_nom": "A", "estado": "FALLECIDO", "cargado_en": day(6), **report},
        {"id_de_caso": 2, "departamento_nom": None, "recuperado": "RECUPERADO", "cargado_en": day(6), **report},
    ])
    got = {(r[0].day, r[1]): tuple(r[2:]) for r in daily_bulletin(feed).collect()}
    assert got == {
        (1, "A"): (2, 0, 0, 2, 0, 0),
        (3, "A"): (0, 0, 0, 2, 0, 0),
        (5, "A"): (0, 1, 0, 2, 1, 0),
        (6, "A"): (-1, 0, 0, 1, 1, 0),
        (6, None): (1, 0, 1, 1, 0, 1),
    }


def test_versions_hold_until_the_next_change(spark, scratch):
    rows = [(1, "ACTIVO", 1), (1, "ACTIVO", 2), (1, "RECUPERADO", 3), (1, "RECUPERADO", 3), (1, "ACTIVO", 5), (2, None, 2)]
    feed = feed_rows(spark, [{"id_de_caso": i, "recuperado": state, "cargado_en": day(d)} for i, state, d in rows])
    got = {(r["id_de_caso"], r["cargado_en"].day): (r["recuperado"], r["vigente_hasta"]) for r in case_versions(feed).collect()}
    assert got == {(1, 1): ("ACTIVO", day(3)), (1, 3): ("RECUPERADO", day(5)), (1, 5): ("ACTIVO", None), (2, 2): (None, None)}
    store_versions(feed, f"{scratch}/versions")
    stored = read_versions(spark, f"{scratch}/versions")
    for moment in range(1, 7):
        then = {r["id_de_caso"]: r["recuperado"] for r in cases_as_of(stored, F.lit(day(moment))).collect()}
        landed = feed.where(F.col("cargado_en") <= F.lit(day(moment)))
        assert then == {r["id_de_caso"]: r["recuperado"] for r in current_cases(landed).collect()}


def test_municipalities_take_their_usual_name_and_share_no_beds(spark):
    names = [("5001", "Medellín"), ("05001", "MEDELLIN"), ("05001.0", "Itagüí"), ("8001", "b"), ("08001", "A"), ("13001", "La Unión"),
             ("5400", "LA UNION"), ("123456", None), (None, "Cali"), ("76001", " ")]
    feed = feed_rows(spark, [{"id_de_caso": k, "ciudad_municipio": c, "ciudad_municipio_nom": n, "cargado_en": day(1)} for k, (c, n) in enumerate(names)])
    capacity = spark.createDataFrame([(1, "medellín ", 10, 1), (2, "La Unión", 5, None), (3, "A.", 7, 2)], schemas.CAPACITY)
    aliases = spark.createDataFrame([("A.", "A")], schemas.ALIASES)
    rows = municipality_dimension(feed, capacity_dimension(capacity, aliases)).collect()
    assert {tuple(r) for r in rows} == {
        ("05001", "05", "MEDELLIN", 3, False, 1, 10, 1),
        ("08001", "08", "A", 2, False, 3, 7, 2),  # both names have one case
        ("13001", "13", "LA UNION", 1, True, None, None, None),
        ("05400", "05", "LA UNION", 1, True, None, None, None),
        ("123456", None, None, 1, False, None, None, None),
        ("76001", "76", None, 1, False, None, None, None),
    }


def test_suggestions_are_the_nearest_names(spark):
    capacity = spark.createDataFrame([(1, "Cali", 1, 1), (2, "Calí x", 1, 1), (3, "Sn. Gil", 1, 1), (4, None, 1, 1), (5, "Bello", 1, 1)], schemas.CAPACITY)
    aliases = spark.createDataFrame([("Sn. Gil", "San Gil")], schemas.ALIASES)
    unmatched = spark.createDataFrame([("CALLI", 3), ("SAN GI", 2), ("CALI Y", 1), ("B", 1), ("", 1), (None, 9)], "nombre string, casos long")
    got = {tuple(r) for r in capacity_suggestions(unmatched, capacity, aliases).collect()}
    assert got == {
        ("CALLI", 3, 1, "Cali", 1), ("SAN GI", 2, 3, "Sn. Gil", 1), ("CALI Y", 1, 2, "Calí x", 1), ("B", 1, None, None, None), ("", 1, None, None, None)
    }
    tied = spark.createDataFrame([("CALI ", 1)], "nombre string, casos long")
    assert {r["id_municipio"] for r in capacity_suggestions(tied, capacity, aliases).collect()} == {1, 2}


def test_waves_begin_at_lows_of_the_excess(spark):
    # Made-up daily cases: a quiet start, a wave, a pause without any case, and a second wave; and one flat department.
    counts = [1] * 30 + [40] * 10 + [0] * 30 + [25] * 10 + [1] * 5
    first = dt.date(2021, 1, 1)
    days = [("a" if k % 2 else "Á", first + dt.timedelta(k), n) for k, n in enumerate(counts)] + [("flat", first + dt.timedelta(k), 3) for k in range(50)]
    base = spark.createDataFrame([(d, f) for d, f, n in days for _ in range(n)], "departamento_nom string, fecha date")
    got = [tuple(r) for r in wave_onsets_by_department(base).orderBy("inicio").collect()]
    assert got == [
        ("A", first + dt.timedelta(30), first + dt.timedelta(39), 400),
        ("A", first + dt.timedelta(70), first + dt.timedelta(79), 250),
    ]


def test_estimated_cases_of_any_run_of_months(spark, sf001):
    feed = read_feed(spark, sf001)
    got = {tuple(r)[:3]: r["casos_aprox"] for r in distinct_cases_by_period(landing_summaries(feed)).collect()}
    landed = {}
    for r in feed.select("departamento_nom", F.date_format("cargado_en", "yyyy-MM").alias("m"), "id_de_caso").collect():
        landed.setdefault(r[0], {}).setdefault(r[1], set()).add(r[2])
    errors = []
    for name, months in landed.items():
        for start in sorted(months):
            seen = set()
            for end in sorted(m for m in months if m >= start):
                seen |= months[end]
                errors.append(abs(got.pop((name, start, end)) / len(seen) - 1))
    assert not got
    assert max(errors) <= 0.15 and sorted(errors)[int(len(errors) * 0.95)] <= 0.05
