"""Incomplete pages, files with other column orders, and texts with line breaks. All rows are made up for the test."""

from __future__ import annotations

import io
import urllib.request

import pytest

from casoflow import schemas
from casoflow.functions.codes import normalize_code
from casoflow.functions.dates import parse_feed_date
from casoflow.sources.csv import read_csv, read_header, schema_drift
from casoflow.sources.feed_pages import PageFetchError, fetch_page
from casoflow.sources.tables import SchemaError


@pytest.mark.parametrize("declared, complete", [("9", True), (None, True), ("1000", False)])
def test_a_page_must_arrive_whole(monkeypatch, declared, complete):
    class Response(io.BytesIO):
        status = 200
        headers = {} if declared is None else {"Content-Length": declared}

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Response(b"a,b\n1,2\n\n"))
    if complete:
        assert fetch_page("http://feed.invalid/1", 5) == "a,b\n1,2\n\n"
    else:
        with pytest.raises(PageFetchError, match="9 of 1000 bytes"):
            fetch_page("http://feed.invalid/1", 5)


def test_files_may_order_their_columns_differently(spark, scratch):
    schema = schemas.T.StructType().add("sexo", "string").add("estado", "string")
    for name, text in (("a", "sexo,estado\nF,Leve\n"), ("b", "estado,sexo\nGrave,M\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    assert sorted(map(tuple, read_csv(spark, scratch, schema).collect())) == [("F", "Leve"), ("M", "Grave")]
    with open(f"{scratch}/c.csv", "w") as file:
        file.write("sexo\nF\n")
    with pytest.raises(SchemaError, match="estado"):
        read_csv(spark, scratch, schema)
    assert schema_drift(read_header(spark, scratch, schema), schema) == [("estado", "falta")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_breaks_make_no_date_or_code(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2021-03-06\n",), ("\n2021-03-06",), ("6/3/2021 0:00:00\n",)], "t string")
        assert [r.d for r in df.select(parse_feed_date("t").alias("d")).collect()] == [None] * 3
        codes = spark.createDataFrame([("5\n",)], "t string").select(normalize_code("t", 2).alias("c"))
        assert codes.first().c == "5\n"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
