"""The municipality table, and capacity rows for names that match none because of typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casoflow.functions import MUNICIPALITY_WIDTH, fold_name, normalize_code
from casoflow.operators.dimensions import KeyedDimension, attach, capacity_names

#: Typing errors that a suggestion may bridge.
GREATEST_DISTANCE = 2


def municipality_dimension(cases: DataFrame, capacity: KeyedDimension) -> DataFrame:
    """One row per municipality code: its cases, usual name, department and hospital capacity.

    `cases` are current cases with the feed's columns `ciudad_municipio` and `ciudad_municipio_nom`. The name is
    the folded one that most cases of the code carry; ties go to the first in code-point order. Capacity
    rows name no department, so codes that share a name get none.
    """
    named = cases.select(
        normalize_code("ciudad_municipio", MUNICIPALITY_WIDTH).alias("codigo_municipio"), fold_name("ciudad_municipio_nom").alias("nombre")
    )
    counted = named.where("codigo_municipio is not null").groupBy("codigo_municipio", "nombre").agg(F.count("*").alias("n"))
    most = F.min_by("nombre", F.when(F.col("nombre") != "", F.struct(-F.col("n"), F.col("nombre"))))
    codes = counted.groupBy("codigo_municipio").agg(F.sum("n").alias("casos"), most.alias("nombre"))
    shared = F.col("nombre").isNotNull() & (F.count("*").over(Window.partitionBy("nombre")) > 1)
    beds = ["id_municipio", "camas", "camas_uci"]
    found = attach(codes.withColumn("compartido", shared), F.col("nombre"), capacity, beds)
    return found.select(
        "codigo_municipio",
        F.when(F.col("codigo_municipio").rlike(r"\A[0-9]{5}\z"), F.substring("codigo_municipio", 1, 2)).alias("codigo_departamento"),
        "nombre",
        "casos",
        "compartido",
        *[F.when(~F.col("compartido"), F.col(c)).alias(c) for c in beds],
    )


def _with_omissions(names: DataFrame, name: str, most: int) -> DataFrame:
    """`names`, once for every text `short` that is left of `name` without up to `most` of its characters."""
    texts = F.array(F.col(name))
    for _ in range(most):
        step = F.flatten(F.transform(texts, lambda t: F.when(t == "", F.array(t)).otherwise(_each_omission(t))))
        texts = F.array_distinct(F.concat(texts, step))
    return names.withColumn("short", F.explode(texts))


def _each_omission(text: F.Column) -> F.Column:
    places = F.sequence(F.lit(1), F.char_length(text))
    return F.transform(places, lambda k: F.concat(F.substr(text, F.lit(1), k - 1), F.substr(text, k + 1)))


def capacity_suggestions(unmatched: DataFrame, capacity: DataFrame, aliases: DataFrame | None, greatest: int = GREATEST_DISTANCE) -> DataFrame:
    """For each unmatched `nombre` (with its `casos`), the capacity rows nearest to it by number of typing errors.

    Two names that differ by so many inserted, deleted or replaced characters become equal if each loses that
    many at most. So the shortened names are joined by equality, and only those that meet are compared.
    A name without a capacity row near enough has one row without suggestion.
    """
    names = unmatched.where("nombre is not null").select("nombre", "casos")
    rows = capacity.select("id_municipio", F.col("municipio").alias("as_read"), "municipio")
    rows = capacity_names(rows, aliases).select("id_municipio", F.col("as_read").alias("municipio"), fold_name("municipio").alias("plegado"))
    met = (
        _with_omissions(names, "nombre", greatest)
        .join(_with_omissions(rows.where("plegado is not null"), "plegado", greatest), "short")
        .select("nombre", "id_municipio", "municipio", "plegado")
        .distinct()
        .withColumn("distancia", F.levenshtein("nombre", "plegado"))
        .where(F.col("distancia") <= greatest)
    )
    nearest = met.withColumn("least", F.min("distancia").over(Window.partitionBy("nombre"))).where("distancia = least")
    return names.join(nearest, "nombre", "left").select("nombre", "casos", "id_municipio", "municipio", "distancia")
