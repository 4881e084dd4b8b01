"""Streaming jobs over small made-up feed files: restarts, late rows and re-sends."""

from __future__ import annotations

import datetime as dt

from casoflow import schemas
from casoflow.plans.incremental import case_state
from casoflow.streaming import feed_stream

TS = dt.datetime


def write_batch(spark, path, rows):
    """Append feed rows from dicts as new Parquet files (values made up for the test)."""
    df = spark.createDataFrame([tuple(r.get(c) for c in schemas.FEED_COLUMNS) for r in rows], schemas.FEED)
    df.coalesce(1).write.mode("append").parquet(path)


def test_case_state_stream_survives_restart_and_late_rows(spark, scratch):
    landing, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    write_batch(spark, landing, [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01", "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 2)},
        {"id_de_caso": 2, "fecha_reporte_web": "2021-01-01", "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 2)},
    ])
    q = feed_stream.stream_case_state(spark, landing, state, ckpt, files_per_batch=1)
    q.awaitTermination()
    # A later version of case 1, a late older row for case 2, and a re-send of case 2.
    write_batch(spark, landing, [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01", "recuperado": "RECUPERADO", "cargado_en": TS(2021, 2, 1)},
        {"id_de_caso": 2, "fecha_reporte_web": "2021-01-01", "recuperado": "FALLECIDO", "cargado_en": TS(2020, 12, 1)},
        {"id_de_caso": 2, "fecha_reporte_web": "2021-01-01", "recuperado": "ACTIVO", "cargado_en": TS(2021, 1, 2)},
        {"id_de_caso": 3, "fecha_reporte_web": "2022-07-20", "recuperado": "ACTIVO", "cargado_en": TS(2022, 7, 21)},
    ])
    q = feed_stream.stream_case_state(spark, landing, state, ckpt, files_per_batch=1)
    q.awaitTermination()
    got = {r["id_de_caso"]: r["recuperado"] for r in case_state(spark, state).collect()}
    assert got == {1: "RECUPERADO", 2: "ACTIVO", 3: "ACTIVO"}
    assert case_state(spark, state).count() == 3
    # A third start with nothing new changes nothing.
    feed_stream.stream_case_state(spark, landing, state, ckpt, files_per_batch=1).awaitTermination()
    assert {r["id_de_caso"]: r["recuperado"] for r in case_state(spark, state).collect()} == got


def test_daily_counts_count_each_case_once_per_date(spark, scratch):
    landing, counts, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    write_batch(spark, landing, [
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01", "cargado_en": TS(2021, 1, 2)},
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01 00:00:00", "cargado_en": TS(2021, 1, 3)},
        {"id_de_caso": 2, "fecha_reporte_web": "SIN DATO", "cargado_en": TS(2021, 1, 3)},
    ])
    feed_stream.stream_daily_counts(spark, landing, counts, ckpt, files_per_batch=1).awaitTermination()
    write_batch(spark, landing, [
        {"id_de_caso": 3, "fecha_reporte_web": "1/1/2021 0:00:00", "cargado_en": TS(2021, 7, 1)},
        {"id_de_caso": 1, "fecha_reporte_web": "2021-01-01", "cargado_en": TS(2021, 1, 2)},
    ])
    feed_stream.stream_daily_counts(spark, landing, counts, ckpt, files_per_batch=1).awaitTermination()
    got = {r["fecha"]: r["casos"] for r in spark.read.parquet(counts).collect()}
    assert got == {dt.date(2021, 1, 1): 2, None: 1}
