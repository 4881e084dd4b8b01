"""The date, code and name rules and the rates, on hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casoflow.functions import fold_name, guarded_rate, normalize_code, parse_feed_date, percent_rate
from casoflow.functions.dates import with_feed_dates

D = dt.date
DATES = [
    ("2021-03-06 00:00:00", D(2021, 3, 6)),
    ("2021-03-06T00:00:00.000", D(2021, 3, 6)),
    ("6/3/2021 0:00:00", D(2021, 3, 6)),
    ("06/03/2021 00:00:00", D(2021, 3, 6)),
    ("2021-03-06", D(2021, 3, 6)),
    ("  2021-03-06 14:30:00 ", D(2021, 3, 6)),
    ("2020-02-29", D(2020, 2, 29)),
    ("29/2/2024 0:00:00", D(2024, 2, 29)),
    ("2021-02-30 00:00:00", None),
    ("2021-02-29", None),
    ("31/4/2021 0:00:00", None),
    ("2021-06-3l 00:00:00", None),
    ("2021-03-06 25:00:00", None),
    ("2021-3-6", None),
    ("SIN DATO", None),
    ("", None),
    ("   ", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("tz", ["UTC", "America/Bogota", "Asia/Tokyo"])
def test_date_rule_independent_of_session(spark, ansi, tz):
    old = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
        single = [r[0] for r in df.select(parse_feed_date("t")).collect()]
        staged = [r["d"] for r in with_feed_dates(df, {"d": "t"}).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert single == [d for _, d in DATES]
    assert staged == [d for _, d in DATES]


CODES = [
    ("5", 2, "05"),
    ("05", 2, "05"),
    (" 05 ", 2, "05"),
    ("5.0", 2, "05"),
    ("005", 2, "05"),
    ("13001", 2, "13001"),
    ("13001.0", 2, "13001"),
    ("5001", 5, "05001"),
    (" 05001 ", 5, "05001"),
    ("5001.0", 5, "05001"),
    ("0", 2, "00"),
    ("5.1", 2, "5.1"),
    (" abc ", 2, "abc"),
    ("", 2, None),
    ("   ", 2, None),
    (None, 2, None),
]


def test_code_rule(spark):
    df = spark.createDataFrame([(t, w) for t, w, _ in CODES], "t string, w int")
    got = [r[0] for r in df.select(F.when(F.col("w") == 2, normalize_code("t", 2)).otherwise(normalize_code("t", 5))).collect()]
    assert got == [c for _, _, c in CODES]


def test_code_rule_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CODES], "t string")
    once = df.select(normalize_code("t", 2).alias("c"))
    twice = once.select("c", normalize_code("c", 2).alias("cc")).collect()
    assert all(r["c"] == r["cc"] for r in twice)


def test_fold_name(spark):
    df = spark.createDataFrame([("El Peñón ",), ("EL PENON",), (" bogotá   d.c. ",), ("Medellín",), (None,)], "t string")
    assert [r[0] for r in df.select(fold_name("t")).collect()] == ["EL PENON", "EL PENON", "BOGOTA D.C.", "MEDELLIN", None]


def test_rates_round_half_up_after_dividing(spark):
    df = spark.createDataFrame([(1, 800), (23, 160), (5, 0), (5, -1), (5, None)], "n long, d long")
    got = df.select(percent_rate("n", "d").alias("p"), guarded_rate("n", "d").alias("g")).collect()
    assert [r["p"] for r in got[:2]] == [0.13, 14.37]
    assert [r["g"] for r in got[2:]] == [None, None, None]
