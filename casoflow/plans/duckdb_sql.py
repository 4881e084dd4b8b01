"""The same results stated as DuckDB SQL, used by the tests as an independent check.

Each constant is one SELECT over the input tables registered as views under
their own names (`casos_feed`, `poblacion_departamento`, `capacidad_municipio`,
`alias_municipio`). The rules are written differently from the Spark code:
dates through `try_strptime`, codes through integer casts. Approximate
results (percentiles, distinct-count sketches) have no SQL here; their tests
check the allowed error instead.
"""

from __future__ import annotations

from casoflow import schemas

_TRIM = "trim({x}, ' ' || chr(9))"


def date_rule(x: str) -> str:
    """The date rule on SQL expression x, as DuckDB SQL."""
    t = _TRIM.format(x=x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')"
        f" WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')"
        f" WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S.%g')"
        f" WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S')"
        " END)::DATE"
    )


def code_rule(x: str, width: int) -> str:
    """The code rule on SQL expression x at the given width, as DuckDB SQL."""
    t = _TRIM.format(x=x)
    v = f"CAST(CAST(split_part({t}, '.', 1) AS HUGEINT) AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0+)?') THEN"
        f" (CASE WHEN length({v}) < {width} THEN lpad({v}, {width}, '0') ELSE {v} END)"
        f" WHEN {t} = '' THEN NULL ELSE {t} END)"
    )


def fold(x: str) -> str:
    """Name folding on SQL expression x, as DuckDB SQL."""
    t = _TRIM.format(x=x)
    return f"regexp_replace(translate(upper({t}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[ \\t]+', ' ', 'g')"


def rate(num: str, den: str, scale: str = "100") -> str:
    return f"round(CAST({num} AS DOUBLE) / {den} * {scale}, 2)"


CURRENT = """cur AS (
  SELECT * FROM casos_feed
  QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY cargado_en DESC) = 1
)"""

POP = f"""pop AS (
  SELECT codigo_departamento, departamento, poblacion, {code_rule('codigo_departamento', 2)} AS k
  FROM poblacion_departamento
)"""

CAP = f"""cap AS (
  SELECT c.id_municipio, c.camas, c.camas_uci, {fold('coalesce(a.municipio, c.municipio)')} AS k
  FROM capacidad_municipio c LEFT JOIN alias_municipio a ON c.municipio = a.alias
)"""

TRUSTED = f"""trusted AS (
  SELECT
    cur.id_de_caso, cur.fecha_reporte_web, {date_rule('cur.fecha_reporte_web')} AS fecha_reporte_web_date,
    cur.fecha_de_notificaci_n,
    CAST(year({date_rule('cur.fecha_reporte_web')}) AS INTEGER) AS anio,
    CAST(month({date_rule('cur.fecha_reporte_web')}) AS INTEGER) AS mes,
    CAST(day({date_rule('cur.fecha_reporte_web')}) AS INTEGER) AS dia,
    cur.departamento AS codigo_divipola_departamento, cur.departamento_nom,
    cur.ciudad_municipio AS codigo_divipola_municipio, cur.ciudad_municipio_nom AS nombre_municipio,
    cur.edad, cur.unidad_medida, cur.sexo, cur.fuente_tipo_contagio, cur.ubicacion, cur.estado,
    cur.pais_viajo_1_cod, cur.pais_viajo_1_nom, cur.recuperado, cur.fecha_inicio_sintomas,
    cur.fecha_muerte, cur.fecha_diagnostico, cur.fecha_recuperado, cur.tipo_recuperacion,
    cur.per_etn_, cur.nom_grupo_,
    pop.codigo_departamento, pop.departamento AS departamento_nombre_normalizado, pop.poblacion
  FROM cur LEFT JOIN pop ON {code_rule('cur.departamento', 2)} = pop.k
)"""

BASE = f"""based AS (
  SELECT *, coalesce({date_rule('fecha_diagnostico')}, {date_rule('fecha_reporte_web')}) AS fecha
  FROM cur
),
base AS (
  SELECT
    b.id_de_caso, b.fecha,
    {date_rule('b.fecha_diagnostico')} AS fecha_diagnostico,
    {date_rule('b.fecha_recuperado')} AS fecha_recuperado,
    b.departamento_nom, b.ciudad_municipio_nom AS municipio_nom, b.sexo, b.edad, b.estado, b.recuperado,
    cap.camas, cap.camas_uci, cap.id_municipio AS cap_id, b.unidad_medida
  FROM based b LEFT JOIN cap ON {fold('b.ciudad_municipio_nom')} = cap.k
  WHERE b.fecha IS NOT NULL
)"""

_BASE_WITH = f"WITH {CURRENT},\n{CAP},\n{BASE}\n"

DEATHS = "count(*) FILTER (WHERE estado = 'FALLECIDO')"
RECOVERIES = "count(*) FILTER (WHERE recuperado = 'RECUPERADO')"

TRUSTED_CASES = f"WITH {CURRENT},\n{POP},\n{TRUSTED}\nSELECT * FROM trusted"

ANALYSIS_BASE = _BASE_WITH + """SELECT id_de_caso, fecha, fecha_diagnostico, fecha_recuperado, departamento_nom,
  municipio_nom, sexo, edad, estado, recuperado, camas, camas_uci FROM base"""

CASOS_POR_DEPARTAMENTO = _BASE_WITH + f"""SELECT departamento_nom, count(*) AS casos_totales, {DEATHS} AS fallecidos,
  {RECOVERIES} AS recuperados, {rate(DEATHS, 'count(*)')} AS tasa_mortalidad
FROM base GROUP BY departamento_nom ORDER BY casos_totales DESC"""

TENDENCIA_TEMPORAL = _BASE_WITH + """, daily AS (SELECT fecha, count(*) AS casos_diarios FROM base GROUP BY fecha)
SELECT fecha, casos_diarios,
  round(avg(casos_diarios) OVER (ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS promedio_movil_7d
FROM daily ORDER BY fecha"""

DISTRIBUCION_EDAD_SEXO = _BASE_WITH + """SELECT sexo, count(*) AS casos_totales, avg(edad) AS edad_promedio
FROM base GROUP BY sexo"""

_TOWNS = """, towns AS (
  SELECT municipio_nom, count(*) AS casos_totales, count(*) FILTER (WHERE estado = 'FALLECIDO') AS fallecidos,
    max(camas) AS camas, max(camas_uci) AS camas_uci
  FROM base GROUP BY municipio_nom
)"""

_BEDS_RATE = f"CASE WHEN camas > 0 THEN {rate('casos_totales', 'camas')} END"

TOP_MUNICIPIOS = _BASE_WITH + _TOWNS + f"""
SELECT municipio_nom, casos_totales, fallecidos, camas, camas_uci, {_BEDS_RATE} AS casos_por_100_camas
FROM towns ORDER BY casos_totales DESC, municipio_nom ASC NULLS LAST LIMIT 20"""

CAPACIDAD_HOSPITALARIA = _BASE_WITH + _TOWNS + f"""
SELECT municipio_nom, camas, camas_uci, casos_totales, {_BEDS_RATE} AS casos_por_100_camas FROM towns"""

EVOLUCION_MENSUAL = _BASE_WITH + f"""SELECT strftime(fecha, '%Y-%m') AS anio_mes, departamento_nom, count(*) AS casos_totales,
  {DEATHS} AS fallecidos, {RECOVERIES} AS recuperados
FROM base GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST"""

RESUMEN_EJECUTIVO = _BASE_WITH + f"""SELECT count(*) AS total_casos, {DEATHS} AS total_fallecidos,
  {RECOVERIES} AS total_recuperados,
  CASE WHEN count(*) > 0 THEN {rate(DEATHS, 'count(*)')} END AS tasa_mortalidad
FROM base"""

_DEP_DAILY = f""", dd AS (
  SELECT departamento_nom, fecha, count(*) AS casos, {DEATHS} AS fallecidos FROM base GROUP BY 1, 2
)"""

DAILY_CASES_BY_DEPARTMENT = _BASE_WITH + _DEP_DAILY + """
SELECT departamento_nom, fecha, casos AS casos_diarios,
  round(avg(casos) OVER (PARTITION BY departamento_nom ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2)
    AS promedio_movil_7d
FROM dd"""

CUMULATIVE_CASES_BY_DEPARTMENT = _BASE_WITH + _DEP_DAILY + """
SELECT departamento_nom, fecha, casos, fallecidos,
  CAST(sum(casos) OVER (PARTITION BY departamento_nom ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS BIGINT) AS casos_acumulados,
  CAST(sum(fallecidos) OVER (PARTITION BY departamento_nom ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS fallecidos_acumulados
FROM dd"""

ACTIVE_CASES_BY_DEPARTMENT = _BASE_WITH + f""", ends AS (
  SELECT b.departamento_nom, b.fecha, least(b.fecha_recuperado, {date_rule('c.fecha_muerte')}) AS fin,
    b.estado IS NOT DISTINCT FROM 'FALLECIDO' OR b.recuperado IS NOT DISTINCT FROM 'RECUPERADO' AS cerrado
  FROM base b JOIN cur c ON b.id_de_caso = c.id_de_caso
), ill AS (SELECT * FROM ends WHERE CASE WHEN fin IS NULL THEN NOT cerrado ELSE fin > fecha END),
days AS (
  SELECT departamento_nom, fecha AS dia, 1 AS nuevo, 0 AS cierre FROM ill
  UNION ALL SELECT departamento_nom, fin, 0, 1 FROM ill WHERE fin IS NOT NULL
), counted AS (
  SELECT departamento_nom, dia, CAST(sum(nuevo) AS BIGINT) AS nuevos, CAST(sum(cierre) AS BIGINT) AS cerrados
  FROM days GROUP BY 1, 2
)
SELECT *, CAST(sum(nuevos - cerrados) OVER (PARTITION BY departamento_nom ORDER BY dia) AS BIGINT) AS activos FROM counted"""

AGE_BAND_DISTRIBUTION = _BASE_WITH + f""", aged AS (
  SELECT *, CASE WHEN edad IS NULL THEN NULL WHEN unidad_medida = 1 THEN edad
    WHEN unidad_medida IN (2, 3) THEN 0 END AS anios FROM base
)
SELECT CAST(CASE WHEN anios >= 0 THEN least(floor(anios / 10) * 10, 80) END AS INTEGER) AS banda, sexo,
  count(*) AS casos, {DEATHS} AS fallecidos
FROM aged GROUP BY 1, 2"""

DAILY_DEATHS_BY_DEATH_DATE = f"""WITH {CURRENT}
SELECT {date_rule('fecha_muerte')} AS fecha_muerte, count(*) AS fallecidos
FROM cur WHERE estado = 'FALLECIDO' GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

INCIDENCE_PER_100K = f"""WITH {CURRENT},\n{POP},\n{TRUSTED}
SELECT codigo_departamento, any_value(departamento_nombre_normalizado) AS departamento,
  any_value(poblacion) AS poblacion, count(*) AS casos, {DEATHS} AS fallecidos,
  CASE WHEN any_value(poblacion) > 0 THEN {rate('count(*)', 'any_value(poblacion)', '100000')} END AS tasa_100k
FROM trusted WHERE codigo_departamento IS NOT NULL GROUP BY codigo_departamento"""

MORTALITY_BY_MUNICIPALITY_CODE = f"""WITH {CURRENT}
SELECT {code_rule('ciudad_municipio', 5)} AS codigo_municipio, count(*) AS casos, {DEATHS} AS fallecidos,
  {rate(DEATHS, 'count(*)')} AS tasa_mortalidad
FROM cur GROUP BY 1"""

IMPORTED_CASES_BY_COUNTRY = f"""WITH {CURRENT}
SELECT pais_viajo_1_cod, count(*) AS casos, count(*) FILTER (WHERE {fold('estado')} = 'FALLECIDO') AS fallecidos
FROM cur WHERE {fold('fuente_tipo_contagio')} = 'IMPORTADO' GROUP BY 1"""

UNMATCHED_POPULATION_CODES = f"""WITH {CURRENT},\n{POP}
SELECT {code_rule('departamento', 2)} AS codigo, count(*) AS casos, count(DISTINCT departamento_nom) AS nombres
FROM cur WHERE NOT EXISTS (SELECT 1 FROM pop WHERE pop.k = {code_rule('cur.departamento', 2)})
GROUP BY 1"""

UNMATCHED_CAPACITY_NAMES = _BASE_WITH + f"""SELECT {fold('municipio_nom')} AS nombre, count(*) AS casos,
  count(DISTINCT municipio_nom) AS variantes
FROM base WHERE cap_id IS NULL GROUP BY 1"""

_FEED_COLUMNS = [
    ("id_de_caso", False), ("fecha_reporte_web", True), ("fecha_de_notificaci_n", True), ("departamento", True),
    ("departamento_nom", True), ("ciudad_municipio", True), ("ciudad_municipio_nom", True), ("edad", False),
    ("unidad_medida", False), ("sexo", True), ("fuente_tipo_contagio", True), ("ubicacion", True),
    ("estado", True), ("pais_viajo_1_cod", False), ("pais_viajo_1_nom", True), ("recuperado", True),
    ("fecha_inicio_sintomas", True), ("fecha_muerte", True), ("fecha_diagnostico", True),
    ("fecha_recuperado", True), ("tipo_recuperacion", True), ("per_etn_", False), ("nom_grupo_", True),
    ("cargado_en", False),
]

FEED_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, count(*) AS filas, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
    + (f"count(*) FILTER (WHERE {_TRIM.format(x=c)} = '')" if text else "CAST(NULL AS BIGINT)")
    + f" AS vacios, count(DISTINCT {c}) AS distintos FROM casos_feed"
    for c, text in _FEED_COLUMNS
)

_ALL = ", ".join(c for c, _ in _FEED_COLUMNS)

DUPLICATE_FEED_ROWS = f"""SELECT id_de_caso, cargado_en, count(*) AS veces FROM casos_feed
GROUP BY {_ALL} HAVING count(*) >= 2"""

DEDUPE_FEED_ROWS = "SELECT DISTINCT * FROM casos_feed"

CASE_VERSION_HISTORY = """WITH d AS (SELECT DISTINCT * FROM casos_feed)
SELECT id_de_caso, count(*) AS versiones, min(cargado_en) AS primera_carga, max(cargado_en) AS ultima_carga,
  arg_min(recuperado, cargado_en) AS recuperado_inicial, arg_max(recuperado, cargado_en) AS recuperado_final
FROM d GROUP BY id_de_caso HAVING count(*) >= 2"""

LATE_ARRIVING_ROWS = f"""WITH r AS (
  SELECT {date_rule('fecha_reporte_web')} AS reporte, CAST(timezone('UTC', cargado_en) AS DATE) AS carga FROM casos_feed
)
SELECT strftime(reporte, '%Y-%m') AS anio_mes, count(*) AS filas,
  count(*) FILTER (WHERE carga - reporte > 7) AS tardias, CAST(max(carga - reporte) AS INTEGER) AS retraso_max
FROM r WHERE reporte IS NOT NULL GROUP BY 1"""

MUNICIPALITY_NAME_CONFLICTS = f"""WITH {CURRENT}
SELECT {fold('ciudad_municipio_nom')} AS nombre, count(DISTINCT {code_rule('ciudad_municipio', 5)}) AS codigos,
  count(*) AS casos
FROM cur WHERE ciudad_municipio_nom IS NOT NULL GROUP BY 1
HAVING count(DISTINCT {code_rule('ciudad_municipio', 5)}) >= 2"""

_DATE_COLUMNS = [
    "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_inicio_sintomas",
    "fecha_muerte", "fecha_diagnostico", "fecha_recuperado",
]

UNPARSED_DATE_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, {c} AS texto, count(*) AS filas FROM casos_feed "
    f"WHERE {c} IS NOT NULL AND {date_rule(c)} IS NULL GROUP BY {c}"
    for c in _DATE_COLUMNS
)

_LABEL_COLUMNS = ["sexo", "fuente_tipo_contagio", "ubicacion", "estado", "recuperado", "tipo_recuperacion"]

LABEL_SPELLING_VARIANTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS columna, {c} AS valor, {fold(c)} AS plegado, count(*) AS filas FROM casos_feed GROUP BY {c}"
    for c in _LABEL_COLUMNS
)

_DEP = code_rule("departamento", 2)
_MUN = code_rule("ciudad_municipio", 5)

QUARANTINE_INVALID_CASES = f"""SELECT id_de_caso, cargado_en,
  CASE WHEN {date_rule('fecha_reporte_web')} IS NULL THEN 'fecha_reporte_invalida'
       WHEN {_DEP} IS NULL OR NOT regexp_full_match({_DEP}, '[0-9]+') THEN 'departamento_invalido'
       WHEN {_MUN} IS NULL OR NOT regexp_full_match({_MUN}, '[0-9]+') THEN 'municipio_invalido' END AS motivo
FROM casos_feed
WHERE {date_rule('fecha_reporte_web')} IS NULL
   OR {_DEP} IS NULL OR NOT regexp_full_match({_DEP}, '[0-9]+')
   OR {_MUN} IS NULL OR NOT regexp_full_match({_MUN}, '[0-9]+')"""

ROW_COUNTS_BY_STAGE = f"""WITH {CURRENT},\n{POP},\n{TRUSTED},\n{CAP},\n{BASE}
SELECT 'feed' AS etapa, count(*) AS filas FROM casos_feed
UNION ALL SELECT 'casos', count(*) FROM trusted
UNION ALL SELECT 'fecha_reporte_nula', count(*) FILTER (WHERE fecha_reporte_web_date IS NULL) FROM trusted
UNION ALL SELECT 'sin_poblacion', count(*) FILTER (WHERE codigo_departamento IS NULL) FROM trusted
UNION ALL SELECT 'base', count(*) FROM base
UNION ALL SELECT 'sin_capacidad', count(*) FILTER (WHERE cap_id IS NULL) FROM base
UNION ALL SELECT 'recuperacion',
  count(*) FILTER (WHERE fecha_diagnostico IS NOT NULL AND fecha_recuperado IS NOT NULL) FROM base"""

DIMENSION_KEY_CHECK = f"""WITH {POP},\n{CAP},
keys AS (
  SELECT 'poblacion_departamento' AS tabla, 'codigo_departamento' AS columna, k AS clave FROM pop
  UNION ALL SELECT 'capacidad_municipio', 'municipio', k FROM cap
  UNION ALL SELECT 'capacidad_municipio', 'id_municipio', CAST(id_municipio AS VARCHAR) FROM capacidad_municipio
)
SELECT tabla, columna, clave, count(*) AS filas FROM keys
GROUP BY 1, 2, 3 HAVING count(*) >= 2 OR clave IS NULL"""

NORMALIZE_DEPARTMENT_CODES = f"""SELECT departamento, {code_rule('departamento', 2)} AS codigo, count(*) AS filas
FROM casos_feed WHERE departamento IS NOT NULL GROUP BY departamento"""

NORMALIZE_MUNICIPALITY_CODES = f"""SELECT ciudad_municipio, {code_rule('ciudad_municipio', 5)} AS codigo,
  count(*) AS filas
FROM casos_feed WHERE ciudad_municipio IS NOT NULL GROUP BY ciudad_municipio"""

PARSE_REPORT_DATES = f"""SELECT fecha_reporte_web, {date_rule('fecha_reporte_web')} AS fecha, count(*) AS filas
FROM casos_feed WHERE fecha_reporte_web IS NOT NULL GROUP BY fecha_reporte_web"""

POPULATION_LEFT_JOIN = f"""WITH {POP}
SELECT f.id_de_caso, f.cargado_en, f.departamento, pop.codigo_departamento,
  pop.departamento AS departamento_nombre, pop.poblacion
FROM casos_feed f LEFT JOIN pop ON {code_rule('f.departamento', 2)} = pop.k"""

CAPACITY_LEFT_JOIN = f"""WITH {CAP},
names AS (SELECT DISTINCT ciudad_municipio_nom FROM casos_feed WHERE ciudad_municipio_nom IS NOT NULL)
SELECT n.ciudad_municipio_nom, cap.id_municipio, cap.camas, cap.camas_uci
FROM names n LEFT JOIN cap ON {fold('n.ciudad_municipio_nom')} = cap.k"""

TRUSTED_PARTITION_COUNTS = f"""WITH {CURRENT},\n{POP},\n{TRUSTED}
SELECT anio, mes, dia, count(*) AS filas FROM trusted GROUP BY 1, 2, 3"""

CURRENT_CASE_STATE = f"WITH {CURRENT}\nSELECT * FROM cur"

STREAM_DAILY_CASE_COUNTS = f"""SELECT {date_rule('fecha_reporte_web')} AS fecha, count(DISTINCT id_de_caso) AS casos
FROM casos_feed GROUP BY 1"""

_PUBLISHED = [
    ("casos_por_departamento", "SELECT count(DISTINCT departamento_nom) + max(CASE WHEN departamento_nom IS NULL THEN 1 ELSE 0 END) FROM base"),
    ("tendencia_temporal", "SELECT count(DISTINCT fecha) FROM base"),
    ("distribucion_edad_sexo", "SELECT count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) FROM base"),
    ("top_municipios", "SELECT least(20, count(DISTINCT municipio_nom) + max(CASE WHEN municipio_nom IS NULL THEN 1 ELSE 0 END)) FROM base"),
    ("capacidad_hospitalaria", "SELECT count(DISTINCT municipio_nom) + max(CASE WHEN municipio_nom IS NULL THEN 1 ELSE 0 END) FROM base"),
    ("evolucion_mensual", "SELECT count(*) FROM (SELECT DISTINCT strftime(fecha, '%Y-%m'), departamento_nom FROM base)"),
    ("analisis_recuperacion", "SELECT 1"),
    ("resumen_ejecutivo", "SELECT 1"),
]

PUBLISH_REPORTS = _BASE_WITH + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS reporte, CAST(({q}) AS BIGINT) AS filas" for name, q in _PUBLISHED
)

FEED_TO_REPORTS_RUN = (
    _BASE_WITH
    + "SELECT 'trusted' AS tabla, CAST((SELECT count(DISTINCT id_de_caso) FROM casos_feed) AS BIGINT) AS filas\nUNION ALL\n"
    + "\nUNION ALL\n".join(f"SELECT '{name}', CAST(({q}) AS BIGINT)" for name, q in _PUBLISHED)
)

REPORT_INVARIANTS_CHECK = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS chequeo, true AS cumple"
    for c in [
        "suma_departamentos", "suma_diaria", "suma_sexo", "suma_capacidad", "suma_mensual",
        "fallecidos", "recuperados", "top_en_capacidad", "top_20",
    ]
)

HOSPITAL_LOAD_BY_DEPARTMENT = f"""WITH {CURRENT}
SELECT departamento_nom, count(*) AS casos,
  count(*) FILTER (WHERE {fold('ubicacion')} = 'CASA') AS en_casa,
  count(*) FILTER (WHERE {fold('ubicacion')} = 'HOSPITAL') AS hospital,
  count(*) FILTER (WHERE {fold('ubicacion')} = 'HOSPITAL UCI') AS uci,
  count(*) FILTER (WHERE {fold('ubicacion')} = 'FALLECIDO') AS fallecidos
FROM cur GROUP BY departamento_nom"""

WEEKLY_INCIDENCE_BY_DEPARTMENT = f"""WITH {CURRENT},\n{POP},\n{TRUSTED}
SELECT codigo_departamento, CAST(date_trunc('week', fecha_reporte_web_date) AS DATE) AS semana, count(*) AS casos,
  any_value(poblacion) AS poblacion,
  CASE WHEN any_value(poblacion) > 0 THEN {rate('count(*)', 'any_value(poblacion)', '100000')} END AS tasa_100k
FROM trusted WHERE codigo_departamento IS NOT NULL AND fecha_reporte_web_date IS NOT NULL
GROUP BY 1, 2"""

CASE_FATALITY_BY_AGE_BAND = _BASE_WITH + f""", aged AS (
  SELECT *, CASE WHEN edad IS NULL THEN NULL WHEN unidad_medida = 1 THEN edad
    WHEN unidad_medida IN (2, 3) THEN 0 END AS anios FROM base
)
SELECT CAST(CASE WHEN anios >= 0 THEN least(floor(anios / 10) * 10, 80) END AS INTEGER) AS banda, departamento_nom,
  count(*) AS casos, {DEATHS} AS fallecidos, {rate(DEATHS, 'count(*)')} AS tasa_letalidad
FROM aged GROUP BY 1, 2"""

FEED_TEXT_SHAPES = r"""
SELECT columna,
  regexp_replace(regexp_replace(regexp_replace(valor, '[\p{L}\p{M}]+', 'a', 'g'), '\p{Nd}+', '9', 'g'),
    '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS forma,
  count(*) AS filas, min(cargado_en) AS primera_carga, max(cargado_en) AS ultima_carga
FROM casos_feed UNPIVOT INCLUDE NULLS (
  valor FOR columna IN (COLUMNS(* EXCLUDE (id_de_caso, edad, unidad_medida, pais_viajo_1_cod, per_etn_, cargado_en)))
)
GROUP BY ALL"""

NOWCAST_DAILY_CASES = f"""
WITH firsts AS (
  SELECT {date_rule('fecha_reporte_web')} AS d, CAST(cargado_en AS DATE) AS landed FROM casos_feed
  QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY cargado_en) = 1
), c AS (
  SELECT d, greatest(landed - d, 0) AS delay, count(*) AS n FROM firsts
  WHERE d <= DATE '2022-01-15' GROUP BY ALL
), f AS (
  SELECT k, coalesce(sum(n) FILTER (WHERE delay <= k) / nullif(sum(n) FILTER (WHERE delay <= k - 1), 0), 1) AS growth
  FROM range(1, 1500) ks(k) JOIN c ON d + CAST(k AS INT) <= DATE '2022-01-15' GROUP BY k
), days AS (
  SELECT d, coalesce(sum(n) FILTER (WHERE delay <= DATE '2022-01-15' - d), 0) AS known, sum(n) AS final FROM c GROUP BY d
)
SELECT d AS fecha, CAST(known AS BIGINT) AS casos_conocidos, known * coalesce(product(growth), 1) AS casos_esperados,
  CAST(final AS BIGINT) AS casos_finales
FROM days LEFT JOIN f ON k > DATE '2022-01-15' - d GROUP BY d, known, final"""

DAILY_BULLETIN = f"""
WITH last_of_day AS (
  SELECT *, CAST(timezone('UTC', cargado_en) AS DATE) AS dia FROM casos_feed
  QUALIFY row_number() OVER (PARTITION BY id_de_caso, dia ORDER BY cargado_en DESC) = 1
), spans AS (
  SELECT *, lead(dia) OVER (PARTITION BY id_de_caso ORDER BY dia) AS hasta,
    coalesce({date_rule('fecha_diagnostico')}, {date_rule('fecha_reporte_web')}) AS fecha
  FROM last_of_day
), days AS (
  SELECT dia AS fecha_carga, lag(dia) OVER (ORDER BY dia) AS anterior FROM (SELECT DISTINCT dia FROM last_of_day)
), totals AS (
  SELECT fecha_carga, anterior, departamento_nom, count(*) AS casos, {DEATHS} AS fallecidos, {RECOVERIES} AS recuperados
  FROM days JOIN spans ON dia <= fecha_carga AND (hasta IS NULL OR hasta > fecha_carga)
  WHERE fecha IS NOT NULL GROUP BY ALL
)
SELECT t.fecha_carga, t.departamento_nom, t.casos - coalesce(p.casos, 0) AS casos_nuevos,
  t.fallecidos - coalesce(p.fallecidos, 0) AS fallecidos_nuevos, t.recuperados - coalesce(p.recuperados, 0) AS recuperados_nuevos,
  t.casos AS casos_totales, t.fallecidos AS fallecidos_totales, t.recuperados AS recuperados_totales
FROM totals t LEFT JOIN totals p
  ON p.fecha_carga = t.anterior AND p.departamento_nom IS NOT DISTINCT FROM t.departamento_nom"""

MUNICIPALITY_DIMENSION = f"""WITH {CURRENT},\n{CAP},
names AS (
  SELECT {code_rule('ciudad_municipio', 5)} AS code, nullif({fold('ciudad_municipio_nom')}, '') AS name, count(*) AS n
  FROM cur GROUP BY ALL HAVING code IS NOT NULL
), codes AS (
  SELECT code, CAST(sum(n) AS BIGINT) AS casos,
    (SELECT name FROM names o WHERE o.code = names.code AND name IS NOT NULL ORDER BY n DESC, encode(name) LIMIT 1) AS nombre
  FROM names GROUP BY code
), shared AS (
  SELECT *, nombre IS NOT NULL AND count(*) OVER (PARTITION BY nombre) > 1 AS compartido FROM codes
)
SELECT code AS codigo_municipio, CASE WHEN regexp_full_match(code, '[0-9]{{5}}') THEN code[:2] END AS codigo_departamento,
  nombre, casos, compartido, id_municipio, camas, camas_uci
FROM shared LEFT JOIN cap ON nombre = k AND NOT compartido"""

CAPACITY_NAME_SUGGESTIONS = f"""WITH missing AS ({UNMATCHED_CAPACITY_NAMES}),
rows AS (
  SELECT c.id_municipio, c.municipio, {fold('coalesce(a.municipio, c.municipio)')} AS k
  FROM capacidad_municipio c LEFT JOIN alias_municipio a ON c.municipio = a.alias
), near AS (
  SELECT nombre, id_municipio, municipio, CAST(levenshtein(nombre, k) AS INTEGER) AS distancia FROM missing JOIN rows ON levenshtein(nombre, k) <= 2
  QUALIFY levenshtein(nombre, k) = min(levenshtein(nombre, k)) OVER (PARTITION BY nombre)
)
SELECT nombre, casos, id_municipio, municipio, distancia FROM missing LEFT JOIN near USING (nombre) WHERE nombre IS NOT NULL"""

_CONTENT = ", ".join(c for c, _ in _FEED_COLUMNS if c not in ("id_de_caso", "cargado_en"))

CASE_HISTORY_INTERVALS = f"""WITH states AS (
  SELECT *, row({_CONTENT}) AS content FROM casos_feed
  QUALIFY row_number() OVER (PARTITION BY id_de_caso, cargado_en) = 1
), starts AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY id_de_caso ORDER BY cargado_en)
  QUALIFY row_number() OVER w = 1 OR lag(content) OVER w IS DISTINCT FROM content
)
SELECT {_ALL}, lead(cargado_en) OVER (PARTITION BY id_de_caso ORDER BY cargado_en) AS vigente_hasta FROM starts"""

WAVE_ONSETS_BY_DEPARTMENT = _BASE_WITH + f""", n AS (SELECT {fold('departamento_nom')} AS d, fecha, count(*) AS n FROM base GROUP BY ALL),
spans AS (SELECT d, min(fecha) AS a, max(fecha) - min(fecha) + 1 AS days, CAST(sum(n) AS BIGINT) AS total FROM n GROUP BY d),
e AS (
  SELECT spans.d, a, total * days AS rise, k, coalesce(n, 0) AS n,
    20 * (coalesce(sum(n) OVER (PARTITION BY spans.d ORDER BY k), 0) * days - total * k) AS e
  FROM spans, range(0, 3000) r(k) LEFT JOIN n ON n.d IS NOT DISTINCT FROM spans.d AND n.fecha = a + CAST(k - 1 AS INTEGER)
  WHERE k <= days
), around AS (
  SELECT x.d, x.a, x.k,
    min(y.k) FILTER (WHERE y.k > x.k AND y.e >= x.e + x.rise) AS up, min(y.k) FILTER (WHERE y.k > x.k AND y.e < x.e) AS below,
    max(y.k) FILTER (WHERE y.k < x.k AND y.e >= x.e + x.rise) AS fell, max(y.k) FILTER (WHERE y.k < x.k AND y.e <= x.e) AS lower
  FROM e x JOIN e y ON x.d IS NOT DISTINCT FROM y.d GROUP BY ALL
), lows AS (
  SELECT d, a, k, lead(k, 1, 3000) OVER (PARTITION BY d ORDER BY k) AS next FROM around
  WHERE up < coalesce(below, 3000) AND (lower IS NULL OR fell > lower)
), peaks AS (
  SELECT lows.d, lows.a, lows.k, (SELECT y.k FROM e y WHERE y.d IS NOT DISTINCT FROM lows.d AND y.k > lows.k AND y.k <= next ORDER BY y.e DESC, y.k LIMIT 1) AS peak
  FROM lows
)
SELECT p.d AS departamento, p.a + CAST(p.k AS INTEGER) AS inicio, p.a + CAST(peak - 1 AS INTEGER) AS fin, CAST(sum(n) AS BIGINT) AS casos
FROM peaks p JOIN e ON e.d IS NOT DISTINCT FROM p.d AND e.k > p.k AND e.k <= peak GROUP BY ALL"""

_RECOVERIES = _BASE_WITH + """, r AS (
  SELECT departamento_nom AS d, strftime(fecha_diagnostico, '%Y-%m') AS m, fecha_recuperado - fecha_diagnostico AS dias FROM base
  WHERE fecha_diagnostico IS NOT NULL AND fecha_recuperado IS NOT NULL
), months AS (SELECT DISTINCT d, m FROM r)
"""

RECOVERY_MEDIANS_BY_PERIOD = _RECOVERIES + """SELECT a.d AS departamento_nom, a.m AS desde, b.m AS hasta, count(*) AS n_registros, avg(dias) AS promedio_dias,
  CAST(quantile_disc(dias, 0.5) AS INTEGER) AS mediana_dias
FROM months a JOIN months b ON a.d IS NOT DISTINCT FROM b.d AND a.m <= b.m
JOIN r ON r.d IS NOT DISTINCT FROM a.d AND r.m BETWEEN a.m AND b.m GROUP BY ALL"""

REPRODUCTION_NUMBER_BY_DEPARTMENT = _BASE_WITH + f""", n AS (SELECT {fold('departamento_nom')} AS d, fecha, count(*) AS n FROM base GROUP BY ALL),
w AS (SELECT k, sum((k - i) * power(2 / 3, k - i) / 6) AS w FROM range(1, 1500) a(k), range(0, 7) b(i) WHERE k > i GROUP BY k)
SELECT x.d AS departamento, x.fecha, CAST(sum(y.n) FILTER (WHERE y.fecha > x.fecha - 7) AS BIGINT) AS casos_7d,
  coalesce(sum(y.n * w), 0) AS esperados, sum(y.n) FILTER (WHERE y.fecha > x.fecha - 7) / nullif(sum(y.n * w), 0) AS r
FROM n x JOIN n y ON x.d IS NOT DISTINCT FROM y.d AND y.fecha <= x.fecha LEFT JOIN w ON w.k = x.fecha - y.fecha
GROUP BY x.d, x.fecha"""

OUTCOME_CURVES_BY_AGE_BAND = "WITH RECURSIVE" + _BASE_WITH.removeprefix("WITH") + f""", ends AS (
  SELECT b.fecha, CASE WHEN b.edad >= 0 AND c.unidad_medida = 1 THEN least(b.edad // 10 * 10, 80) WHEN b.edad IS NOT NULL AND c.unidad_medida IN (2, 3) THEN 0 END AS banda,
    {date_rule('c.fecha_muerte')} AS muerte, b.fecha_recuperado AS alta,
    coalesce(b.estado = 'FALLECIDO', false) OR coalesce(b.recuperado = 'RECUPERADO', false) AS cerrado
  FROM base b JOIN cur c ON b.id_de_caso = c.id_de_caso WHERE b.fecha <= DATE '2022-01-15'
), kinds AS (
  SELECT banda, greatest(least(muerte, alta, DATE '2022-01-15') - fecha, 0) AS dia,
    CASE WHEN muerte <= coalesce(alta, muerte) AND muerte <= DATE '2022-01-15' THEN 'm' WHEN alta <= DATE '2022-01-15' THEN 'r' END AS kind
  FROM ends WHERE muerte IS NOT NULL OR alta IS NOT NULL OR NOT cerrado
), lengths AS (
  SELECT banda, dia, count(*) AS n, count(*) FILTER (WHERE kind = 'm') AS m, count(*) FILTER (WHERE kind = 'r') AS r FROM kinds GROUP BY banda, dia
), risk AS (
  SELECT *, sum(n) OVER (PARTITION BY banda ORDER BY dia DESC) AS en_riesgo FROM lengths
), steps AS (
  SELECT banda, dia, en_riesgo, m, r, row_number() OVER (PARTITION BY banda ORDER BY dia) AS k FROM risk WHERE m + r > 0
), curve AS (
  SELECT *, m / en_riesgo AS pm, r / en_riesgo AS pr FROM steps WHERE k = 1
  UNION ALL
  SELECT s.*, pm + (1 - pm - pr) * s.m / s.en_riesgo, pr + (1 - pm - pr) * s.r / s.en_riesgo
  FROM curve c JOIN steps s ON s.banda IS NOT DISTINCT FROM c.banda AND s.k = c.k + 1
)
SELECT CAST(banda AS INTEGER) AS banda, CAST(dia AS INTEGER) AS dia, CAST(en_riesgo AS BIGINT) AS en_riesgo, m AS fallecidos, r AS recuperados,
  pm AS prob_muerte, pr AS prob_recuperado
FROM curve"""

_COMPARED = [name for name in schemas.TRUSTED_COLUMNS if name != "id_de_caso"]

TRUSTED_CHANGE_REPORT = f"""WITH new AS (WITH {CURRENT},\n{POP},\n{TRUSTED} SELECT * FROM trusted),
old AS (WITH {CURRENT.replace("FROM casos_feed", "FROM casos_feed WHERE cargado_en < '2022-02-01'")},\n{POP},\n{TRUSTED} SELECT * FROM trusted)
SELECT 'id_de_caso' AS columna, count(*) FILTER (WHERE o.id_de_caso = n.id_de_caso) AS iguales, 0 AS cambiados,
  count(*) FILTER (WHERE n.id_de_caso IS NULL) AS perdidos, count(*) FILTER (WHERE o.id_de_caso IS NULL) AS ganados
FROM old o FULL JOIN new n ON o.id_de_caso = n.id_de_caso
""" + "".join(
    f"""UNION ALL SELECT '{c}', count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM n.{c}), count(*) FILTER (WHERE o.{c} <> n.{c}),
  count(o.{c}) FILTER (WHERE n.{c} IS NULL), count(n.{c}) FILTER (WHERE o.{c} IS NULL) FROM old o JOIN new n ON o.id_de_caso = n.id_de_caso
"""
    for c in _COMPARED
)
