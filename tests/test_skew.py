"""A case holding a large share of the rows: copies and versions (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casoflow import schemas
from casoflow.plans.trusted import current_cases


def test_hot_case_with_copies_and_versions(spark):
    base = dt.datetime(2021, 1, 1)
    rows = []
    # Case 1: 3,000 exact copies of one row, and 2,000 distinct later versions.
    rows += [(1, "ACTIVO", base)] * 3000
    rows += [(1, f"V{i}", base + dt.timedelta(minutes=i)) for i in range(1, 2001)]
    # Two versions of case 1 share its latest time: either may win, but always the same one.
    rows += [(1, "EMPATE", base + dt.timedelta(minutes=2000))]
    # Ordinary cases, each landed twice.
    rows += [(i, s, base + dt.timedelta(days=d)) for i in range(2, 500) for s, d in [("ACTIVO", 0), ("RECUPERADO", 3)]]
    df = spark.createDataFrame(rows, "id_de_caso long, recuperado string, cargado_en timestamp")
    feed = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t.dataType).alias(c)
                       for c, t in zip(schemas.FEED_COLUMNS, schemas.FEED.fields)])
    first = {r["id_de_caso"]: r["recuperado"] for r in current_cases(feed.repartition(7)).collect()}
    again = {r["id_de_caso"]: r["recuperado"] for r in current_cases(feed.repartition(3)).collect()}
    assert len(first) == 499
    assert first[1] in {"V2000", "EMPATE"}
    assert all(first[i] == "RECUPERADO" for i in range(2, 500))
    assert first == again
