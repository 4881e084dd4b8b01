"""Declared schemas of the inputs and of the published tables.

Nothing is inferred: every reader binds these columns by name and casts them
to the declared types, so a silent change in a landed file shows up as an
error instead of as a different column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS, _DB = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per case record as landed in the raw zone.
FEED = _schema(
    ("id_de_caso", _L),
    ("fecha_reporte_web", _S),
    ("fecha_de_notificaci_n", _S),
    ("departamento", _S),
    ("departamento_nom", _S),
    ("ciudad_municipio", _S),
    ("ciudad_municipio_nom", _S),
    ("edad", _I),
    ("unidad_medida", _I),
    ("sexo", _S),
    ("fuente_tipo_contagio", _S),
    ("ubicacion", _S),
    ("estado", _S),
    ("pais_viajo_1_cod", _I),
    ("pais_viajo_1_nom", _S),
    ("recuperado", _S),
    ("fecha_inicio_sintomas", _S),
    ("fecha_muerte", _S),
    ("fecha_diagnostico", _S),
    ("fecha_recuperado", _S),
    ("tipo_recuperacion", _S),
    ("per_etn_", _I),
    ("nom_grupo_", _S),
    ("cargado_en", _TS),
)
FEED_COLUMNS = FEED.fieldNames()

# The six feed columns that hold date text.
FEED_DATE_COLUMNS = [
    "fecha_reporte_web",
    "fecha_de_notificaci_n",
    "fecha_inicio_sintomas",
    "fecha_muerte",
    "fecha_diagnostico",
    "fecha_recuperado",
]

# The category columns whose spellings vary.
FEED_LABEL_COLUMNS = [
    "sexo",
    "fuente_tipo_contagio",
    "ubicacion",
    "estado",
    "recuperado",
    "tipo_recuperacion",
]

POPULATION = _schema(
    ("codigo_departamento", _S),
    ("departamento", _S),
    ("poblacion", _L),
)

CAPACITY = _schema(
    ("id_municipio", _L),
    ("municipio", _S),
    ("camas", _I),
    ("camas_uci", _I),
)

ALIASES = _schema(
    ("alias", _S),
    ("municipio", _S),
)

# The trusted zone: one row per case, partitioned by anio, mes, dia.
TRUSTED = _schema(
    ("id_de_caso", _L),
    ("fecha_reporte_web", _S),
    ("fecha_reporte_web_date", _D),
    ("fecha_de_notificaci_n", _S),
    ("anio", _I),
    ("mes", _I),
    ("dia", _I),
    ("codigo_divipola_departamento", _S),
    ("departamento_nom", _S),
    ("codigo_divipola_municipio", _S),
    ("nombre_municipio", _S),
    ("edad", _I),
    ("unidad_medida", _I),
    ("sexo", _S),
    ("fuente_tipo_contagio", _S),
    ("ubicacion", _S),
    ("estado", _S),
    ("pais_viajo_1_cod", _I),
    ("pais_viajo_1_nom", _S),
    ("recuperado", _S),
    ("fecha_inicio_sintomas", _S),
    ("fecha_muerte", _S),
    ("fecha_diagnostico", _S),
    ("fecha_recuperado", _S),
    ("tipo_recuperacion", _S),
    ("per_etn_", _I),
    ("nom_grupo_", _S),
    ("codigo_departamento", _S),
    ("departamento_nombre_normalizado", _S),
    ("poblacion", _L),
)
TRUSTED_COLUMNS = TRUSTED.fieldNames()
TRUSTED_PARTITIONS = ["anio", "mes", "dia"]

# What the reports read.
ANALYSIS_BASE = _schema(
    ("id_de_caso", _L),
    ("fecha", _D),
    ("fecha_diagnostico", _D),
    ("fecha_recuperado", _D),
    ("departamento_nom", _S),
    ("municipio_nom", _S),
    ("sexo", _S),
    ("edad", _I),
    ("estado", _S),
    ("recuperado", _S),
    ("camas", _I),
    ("camas_uci", _I),
)
ANALYSIS_BASE_COLUMNS = ANALYSIS_BASE.fieldNames()
