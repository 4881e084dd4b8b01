"""Sinks, sources and incremental writes, each round-tripped through a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from casoflow import schemas
from casoflow.operators.dimensions import DimensionKeyError, capacity_dimension, population_dimension
from casoflow.operators import partitions
from casoflow.operators.partitions import refresh_partitions
from casoflow.plans.incremental import case_state, merge_landings
from casoflow.plans.base import analysis_base
from casoflow.plans.trusted import analysis_input, current_cases, read_trusted, run_trusted, trusted_projection
from casoflow.sources.csv import read_csv, read_feed_csv, write_csv
from casoflow.sources.feed_pages import PageFetchError, current_landing, land_pages
from casoflow.sources.tables import SchemaError

TS = dt.datetime


def feed_rows(spark, rows):
    """Feed rows from dicts; missing columns are NULL. All values are made up for the tests."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FEED_COLUMNS) for r in rows], schemas.FEED)


def population(spark, codes):
    return spark.createDataFrame([(c, f"Dep {c}", 1000) for c in codes], schemas.POPULATION)


def test_null_report_date_partition_round_trip(spark, scratch):
    feed = feed_rows(spark, [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-03-06 00:00:00", "departamento": "5", "cargado_en": TS(2021, 3, 7)},
        {"id_de_caso": 2, "fecha_reporte_web": None, "departamento": "05", "cargado_en": TS(2021, 3, 7)},
        {"id_de_caso": 3, "fecha_reporte_web": "2020-02-30", "departamento": "13001", "cargado_en": TS(2021, 3, 7)},
    ])
    path = f"{scratch}/trusted"
    counts = run_trusted(spark, feed, population(spark, [" 5"]), path)
    back = read_trusted(spark, path)
    assert back.columns == schemas.TRUSTED_COLUMNS
    rows = {r["id_de_caso"]: r for r in back.collect()}
    assert (rows[1]["anio"], rows[1]["mes"], rows[1]["dia"]) == (2021, 3, 6)
    assert rows[2]["anio"] is None and rows[3]["fecha_reporte_web_date"] is None
    assert rows[1]["poblacion"] == 1000 and rows[2]["poblacion"] == 1000 and rows[3]["poblacion"] is None
    assert counts["casos"] == 3 and counts["fechas_no_leidas"] == 1 and counts["sin_poblacion"] == 1
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(path))


def test_overwrite_replaces_the_whole_table(spark, scratch):
    path = f"{scratch}/trusted"
    pop = population(spark, ["5"])
    two = feed_rows(spark, [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-03-06", "cargado_en": TS(2021, 3, 7)},
        {"id_de_caso": 2, "fecha_reporte_web": "2021-03-07", "cargado_en": TS(2021, 3, 8)},
    ])
    run_trusted(spark, two, pop, path)
    one = feed_rows(spark, [{"id_de_caso": 3, "fecha_reporte_web": "2021-03-08", "cargado_en": TS(2021, 3, 9)}])
    run_trusted(spark, one, pop, path)
    assert [r["id_de_caso"] for r in read_trusted(spark, path).collect()] == [3]


def test_repeated_population_code_fails_naming_it(spark):
    with pytest.raises(DimensionKeyError, match="'05'"):
        population_dimension(population(spark, ["5", " 05", "6"]))


def test_capacity_names_match_by_folding_and_aliases(spark):
    capacity = spark.createDataFrame(
        [(1, "Medellín", 10, 1), (2, "Bogotá D.C.", 20, 2), (3, " El Peñón ", 30, 3)], schemas.CAPACITY
    )
    aliases = spark.createDataFrame([("Bogotá D.C.", "BOGOTÁ")], schemas.ALIASES)
    feed = feed_rows(spark, [
        {"id_de_caso": i, "fecha_reporte_web": "2021-01-01", "ciudad_municipio_nom": n, "cargado_en": TS(2021, 1, 2)}
        for i, n in enumerate(["MEDELLIN", "BOGOTA", "EL PENON", "Bogota D.C. norte", None], start=1)
    ])
    got = {r["id_de_caso"]: r["camas"] for r in analysis_base(analysis_input(current_cases(feed)), capacity, aliases).collect()}
    assert got == {1: 10, 2: 20, 3: 30, 4: None, 5: None}
    without_alias = analysis_base(analysis_input(current_cases(feed)), capacity, None)
    assert {r["id_de_caso"]: r["camas"] for r in without_alias.collect()}[2] is None


def test_two_capacity_names_folding_to_one_fail(spark):
    capacity = spark.createDataFrame([(1, "Medellín", 10, 1), (2, "MEDELLIN ", 20, 2)], schemas.CAPACITY)
    with pytest.raises(DimensionKeyError, match="MEDELLIN"):
        capacity_dimension(capacity, None)


def test_csv_quoting_and_header_order(spark, scratch):
    # Made-up text with quotes, commas, a line break, blanks and accents.
    rows = [(1, 'x "y", z', "línea\nsegunda", "  borde  ", "", None), (2, None, "ÁÉÍÓÚ Ñ", "a", "b", "c")]
    schema = "i long, a string, b string, c string, e string, n string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df.select("n", "e", "c", "b", "a", "i"), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_declared_column_fails(spark, scratch):
    df = feed_rows(spark, [{"id_de_caso": 1, "cargado_en": TS(2021, 1, 1)}]).drop("edad")
    write_csv(df, f"{scratch}/feed")
    with pytest.raises(SchemaError, match="edad"):
        read_feed_csv(spark, f"{scratch}/feed")


def test_headers_of_many_files_take_one_job(spark, scratch):
    folder = f"{scratch}/some landing"  # a name with a blank
    os.makedirs(folder)
    for k in range(40):
        with open(f"{folder}/{k}.csv", "w", encoding="utf-8") as out:
            # Made-up rows; every other file has its columns the other way round and a quoted name.
            out.write(f'a,b\n{k},"x, ""{k}"""\n' if k % 2 else f'\ufeff"b",a\n"x, ""{k}""",{k}\n' + f"y,{k}\n" * 3)
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "headers")
    df = read_csv(spark, folder, spark.createDataFrame([], "a long, b string").schema)
    assert len(jobs.getJobIdsForGroup("headers")) == 1
    spark.sparkContext.setJobGroup("other", "other")
    rows = df.collect()
    assert {tuple(r) for r in rows} == {(k, f'x, "{k}"') for k in range(40)} | {(k, "y") for k in range(0, 40, 2)}
    assert len(rows) == 40 + 60
    open(f"{folder}/empty.csv", "w").close()
    with pytest.raises(SchemaError, match="empty"):
        read_csv(spark, folder, df.schema)


def test_failed_page_keeps_previous_landing(spark, scratch):
    df = feed_rows(spark, [{"id_de_caso": i, "cargado_en": TS(2021, 1, 1)} for i in range(5)])
    write_csv(df.coalesce(1), f"{scratch}/pages")
    pages = [f"file://{scratch}/pages/{f}" for f in sorted(os.listdir(f"{scratch}/pages")) if f.endswith(".csv")]
    root = f"{scratch}/raw"
    first = land_pages(spark, pages, root)
    assert current_landing(spark, root) == first
    with pytest.raises(Exception, match="missing-page"):
        land_pages(spark, pages + [f"file://{scratch}/missing-page.csv"], root)
    assert current_landing(spark, root) == first
    assert read_feed_csv(spark, first).count() == 5
    assert isinstance(PageFetchError("x"), RuntimeError)


def _files(path):
    out = {}
    for d, _, fs in os.walk(path):
        for f in fs:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_rewrites_only_affected_partitions(spark, scratch):
    pop = population(spark, ["5"])
    dim = population_dimension(pop)
    path = f"{scratch}/trusted"
    base_rows = [
        {"id_de_caso": i, "fecha_reporte_web": f"2021-03-0{d}", "departamento": "5", "cargado_en": TS(2021, 3, 10)}
        for i, d in [(1, 1), (2, 2), (5, 2), (3, 3), (4, 4)]
    ]
    run_trusted(spark, feed_rows(spark, base_rows), pop, path)
    before = _files(path)
    # Case 2 moves from day 2 to day 5; case 9 is new on day 1.
    newer = feed_rows(spark, [
        {"id_de_caso": 2, "fecha_reporte_web": "2021-03-05", "departamento": "5", "cargado_en": TS(2021, 4, 1)},
        {"id_de_caso": 9, "fecha_reporte_web": "2021-03-01", "departamento": "5", "cargado_en": TS(2021, 4, 1)},
    ])
    changed = trusted_projection(current_cases(newer), dim)
    affected = refresh_partitions(spark, read_trusted, changed, path, "id_de_caso", schemas.TRUSTED_PARTITIONS)
    assert affected == ["anio=2021/mes=3/dia=1", "anio=2021/mes=3/dia=2", "anio=2021/mes=3/dia=5"]
    after = _files(path)
    untouched = [p for p in before if "dia=3" in p or "dia=4" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    got = {r["id_de_caso"]: r["dia"] for r in read_trusted(spark, path).collect()}
    assert got == {1: 1, 2: 5, 5: 2, 3: 3, 4: 4, 9: 1}
    # Moving the last case out of day 2 empties it; days 1, 4 and 5 stay as they are.
    before = _files(path)
    last = feed_rows(spark, [
        {"id_de_caso": 5, "fecha_reporte_web": "2021-03-03", "departamento": "5", "cargado_en": TS(2021, 5, 1)}
    ])
    changed = trusted_projection(current_cases(last), dim)
    refresh_partitions(spark, read_trusted, changed, path, "id_de_caso", schemas.TRUSTED_PARTITIONS)
    got = {r["id_de_caso"]: r["dia"] for r in read_trusted(spark, path).collect()}
    assert got == {1: 1, 2: 5, 5: 3, 3: 3, 4: 4, 9: 1}
    after = _files(path)
    untouched = [p for p in before if any(f"dia={d}" in p for d in (1, 4, 5))]
    assert len(untouched) >= 3 and all(after.get(p) == before[p] for p in untouched)


@pytest.mark.parametrize("stop", ["rows", "list", "swap", "emptied"])
def test_stopped_refresh_loses_no_row(spark, scratch, monkeypatch, stop):
    pop = population(spark, ["5"])
    path = f"{scratch}/trusted"
    rows = [
        {"id_de_caso": i, "fecha_reporte_web": f"2021-03-0{i}", "departamento": "5", "cargado_en": TS(2021, 3, 10)}
        for i in (1, 2, 3)
    ]
    run_trusted(spark, feed_rows(spark, rows + [{**rows[0], "id_de_caso": 4}]), pop, path)
    moved = feed_rows(spark, [{**rows[1], "fecha_reporte_web": "2021-03-01", "cargado_en": TS(2021, 4, 1)}])
    changed = trusted_projection(current_cases(moved), population_dimension(pop))

    def refresh():
        refresh_partitions(spark, read_trusted, changed, path, "id_de_caso", schemas.TRUSTED_PARTITIONS)

    class Stop(Exception):
        pass

    def stopping(*_):
        raise Stop

    with monkeypatch.context() as patched:
        if stop == "rows":  # before the list of partitions is written
            patched.setattr(partitions, "_write_list", stopping)
        elif stop == "list":  # before any partition is replaced
            finish = partitions.finish_refresh
            calls = iter([finish, stopping])
            patched.setattr(partitions, "finish_refresh", lambda *a: next(calls)(*a))
        elif stop == "emptied":  # after the swap, before the list is emptied
            write = partitions._write_list
            patched.setattr(partitions, "_write_list", lambda s, listed, p: write(s, listed, p) if listed else stopping())
        else:  # in the middle of the swap: one partition's files are gone
            patched.setattr(partitions, "finish_refresh", lambda *a, c=iter([1, 0]): next(c) or stopping())
        with pytest.raises(Stop):
            refresh()
    if stop == "swap":
        shutil.rmtree(f"{path}/anio=2021/mes=3/dia=1")
    refresh()
    got = {r["id_de_caso"]: r["dia"] for r in read_trusted(spark, path).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1}
    assert read_trusted(spark, path).count() == 4


def test_merged_landings_ignore_older_rows_and_replays(spark, scratch):
    path = f"{scratch}/state"
    first = feed_rows(spark, [
        {"id_de_caso": 1, "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 1)},
        {"id_de_caso": 2, "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 1)},
    ])
    later = feed_rows(spark, [
        {"id_de_caso": 1, "recuperado": "RECUPERADO", "cargado_en": TS(2021, 2, 1)},
        {"id_de_caso": 2, "recuperado": "FALLECIDO", "cargado_en": TS(2020, 12, 1)},
    ])
    merge_landings(first, path)
    merge_landings(later, path)
    merge_landings(later, path)
    got = {r["id_de_caso"]: r["recuperado"] for r in case_state(spark, path).collect()}
    assert got == {1: "RECUPERADO", 2: "ACTIVO"}
    assert case_state(spark, path).count() == 2


def test_merging_touches_only_parts_with_newer_rows(spark, scratch):
    path = f"{scratch}/state"
    rows = [{"id_de_caso": i, "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 1)} for i in range(0, 400_000, 20_000)]
    parts = merge_landings(feed_rows(spark, rows), path)
    assert len(parts) > 5
    before = _files(path)
    assert merge_landings(feed_rows(spark, rows), path) == []
    assert _files(path) == before
    changed = [{**rows[3], "recuperado": "RECUPERADO", "cargado_en": TS(2021, 1, 2)}, {**rows[4], "cargado_en": TS(2020, 1, 2)}]
    (part,) = merge_landings(feed_rows(spark, changed), path)
    untouched = [p for p in before if f"parte={part}/" not in p]
    assert untouched and all(_files(path).get(p) == before[p] for p in untouched)
    got = {r["id_de_caso"]: r["recuperado"] for r in case_state(spark, path).collect()}
    assert got == {r["id_de_caso"]: "RECUPERADO" if r is rows[3] else "ACTIVO" for r in rows}


def test_merging_leaves_stored_rows_where_they_are(spark, scratch):
    path = f"{scratch}/state"
    rows = [{"id_de_caso": i, "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 1)} for i in range(1, 50)]
    (part,) = merge_landings(feed_rows(spark, rows), path)
    before = _files(path)
    assert merge_landings(feed_rows(spark, [{**rows[0], "recuperado": "RECUPERADO", "cargado_en": TS(2021, 1, 2)}]), path) == [part]
    assert before.items() <= _files(path).items()
    got = {r["id_de_caso"]: r["recuperado"] for r in case_state(spark, path).collect()}
    assert got == {r["id_de_caso"]: "RECUPERADO" if r is rows[0] else "ACTIVO" for r in rows}


def test_large_tables_get_more_csv_files(spark, scratch):
    write_csv(spark.range(0, 100, 1, 1), f"{scratch}/csv", file_rows=30)
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) == 4
    assert read_csv(spark, f"{scratch}/csv", spark.range(1).schema).count() == 100
