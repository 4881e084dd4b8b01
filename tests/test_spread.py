"""Reproduction numbers, outcome curves and column changes on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casoflow.operators.changes import column_changes
from casoflow.plans.spread import outcome_curves_by_age_band, reproduction_number_by_department

FIRST = dt.date(2021, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(n)


def test_reproduction_number_equals_the_plain_sums(spark):
    cases = {"A": {0: 2, 1: 1, 5: 4, 40: 3}, None: {3: 1, 4: 1}}
    rows = [((name or "").lower() or None if k % 2 else name, day(k)) for name, days in cases.items() for k, n in days.items() for _ in range(n)]
    base = spark.createDataFrame(rows, "departamento_nom string, fecha date")
    got = {(r["departamento"], r["fecha"]): r for r in reproduction_number_by_department(base).collect()}
    assert set(got) == {(name, day(k)) for name, days in cases.items() for k in days}
    for name, days in cases.items():
        for k in days:
            row, week = got[name, day(k)], range(k - 6, k + 1)
            expected = sum((d - j) * (2 / 3) ** (d - j) / 6 * n for d in week for j, n in days.items() if j < d)
            assert row["casos_7d"] == sum(days.get(d, 0) for d in week)
            assert row["esperados"] == pytest.approx(expected)
            assert row["r"] == (pytest.approx(row["casos_7d"] / expected) if expected else None)


def test_open_cases_leave_the_curves_when_they_are_no_longer_followed(spark):
    rows = [
        (35, 0, 2, None, "FALLECIDO", None),  # dies on day 2
        (35, 0, 4, 4, None, None),  # both on one day: a death
        (35, 0, None, 4, None, "RECUPERADO"),
        (35, 7, None, None, None, None),  # followed for 3 days only
        (35, 0, None, 20, None, None),  # recovers later than anyone knows yet
        (35, 0, None, None, "FALLECIDO", None),  # over, but nobody knows since when
        (35, 11, None, None, None, None),  # not diagnosed yet
        (None, 5, None, 3, None, None),  # recovered before its diagnosis
    ]
    made = [(e, 1, day(f), m and str(day(m)), r and day(r), s, o) for e, f, m, r, s, o in rows]
    columns = "edad int, unidad_medida int, fecha date, fecha_muerte string, fecha_recuperado date, estado string, recuperado string"
    curves = outcome_curves_by_age_band(spark.createDataFrame(made, columns), F.lit(day(10)))
    got = {(r["banda"], r["dia"]): tuple(r)[2:] for r in curves.collect()}
    assert got == {
        (30, 2): (5, 1, 0, pytest.approx(0.2), 0),
        (30, 4): (3, 1, 1, pytest.approx(0.2 + 0.8 / 3), pytest.approx(0.8 / 3)),
        (None, 0): (1, 0, 1, 0, 1),
    }


def test_changes_are_counted_per_column(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, None, 3), (4, "d", 4)], "id long, t string, n int")
    new = spark.createDataFrame([(1, 1, "a"), (2, 2, "B"), (3, None, None), (5, 5, "e")], "id long, n int, t string")
    got = {tuple(r) for r in column_changes(old, new, "id").collect()}
    assert got == {("id", 3, 0, 1, 1), ("t", 2, 1, 0, 0), ("n", 1, 0, 1, 1)}
    with pytest.raises(ValueError, match="'n'"):
        column_changes(old, new.drop("n"), "id")
    assert {tuple(r)[1:] for r in column_changes(old.limit(0), new.limit(0), "id").collect()} == {(0, 0, 0, 0)}
