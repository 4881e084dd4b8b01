"""Quarantine, header drift and the key check run before a database load (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from casoflow import schemas
from casoflow.plans.quality import quarantine
from casoflow.sources.csv import read_header, schema_drift, write_csv
from casoflow.sources.jdbc import LoadRejected, check_dimension, key_problems

TS = dt.datetime(2021, 1, 1)


def feed_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FEED_COLUMNS) for r in rows], schemas.FEED)


def test_quarantine_sets_aside_rows_with_first_reason(spark, scratch):
    rows = [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01", "departamento": "5", "ciudad_municipio": "5001", "cargado_en": TS},
        {"id_de_caso": 2, "fecha_reporte_web": "SIN DATO", "departamento": None, "ciudad_municipio": None, "cargado_en": TS},
        {"id_de_caso": 3, "fecha_reporte_web": "2021-01-01", "departamento": "x1", "ciudad_municipio": "5001", "cargado_en": TS},
        {"id_de_caso": 4, "fecha_reporte_web": "2021-01-01", "departamento": "05", "ciudad_municipio": " ", "cargado_en": TS},
        {"id_de_caso": 4, "fecha_reporte_web": "2021-01-01", "departamento": "05", "ciudad_municipio": " ", "cargado_en": TS},
    ]
    feed = feed_rows(spark, rows)
    result = quarantine(feed, f"{scratch}/quarantine")
    got = sorted((r["id_de_caso"], r["motivo"]) for r in result.quarantined.collect())
    assert got == [(2, "fecha_reporte_invalida"), (3, "departamento_invalido"), (4, "municipio_invalido"), (4, "municipio_invalido")]
    assert result.counts == {"total": 4, "fecha_reporte_invalida": 1, "departamento_invalido": 1, "municipio_invalido": 2}
    assert sorted(result.passed.collect()) == sorted(feed.where("id_de_caso = 1").collect())


def test_header_drift_names_a_removed_column(spark, scratch):
    feed = feed_rows(spark, [{"id_de_caso": 1, "cargado_en": TS}])
    write_csv(feed.drop("sexo"), f"{scratch}/feed")
    assert schema_drift(read_header(spark, f"{scratch}/feed", schemas.FEED), schemas.FEED) == [("sexo", "falta")]
    write_csv(feed.withColumnRenamed("edad", "Edad"), f"{scratch}/feed2")
    assert sorted(schema_drift(read_header(spark, f"{scratch}/feed2", schemas.FEED), schemas.FEED)) == [("Edad", "sobra"), ("edad", "falta")]


def test_dimension_load_check_names_offending_keys(spark):
    rows = [(1, "A", 1, 1), (2, "B", 1, 1), (2, "B2", 1, 1), (None, "C", 1, 1), (3, "x" * 151, 1, 1)]
    df = spark.createDataFrame(rows, schemas.CAPACITY)
    problems = sorted((r["clave"] or "", r["problema"]) for r in key_problems(df, "id_municipio", "municipio", 150).collect())
    assert problems == [("", "nula"), ("2", "repetida"), ("3", "nombre_largo")]
    with pytest.raises(LoadRejected, match="repetida"):
        check_dimension(df, "id_municipio", "municipio", 150)
    check_dimension(spark.createDataFrame(rows[:2], schemas.CAPACITY), "id_municipio", "municipio", 150)
