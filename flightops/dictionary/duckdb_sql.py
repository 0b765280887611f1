"""DuckDB reference queries for the data dictionary. Tests compare the Spark results against these."""

from __future__ import annotations

from flightops.airport import SCHEMA
from flightops.functions.duckdb_sql import normalize_key

STORED_TABLES = {name: name for name in SCHEMA} | {
    "pase_abordar": """(SELECT NULL::BIGINT AS id, NULL::BIGINT AS ticket_aereo_id, NULL::VARCHAR AS codigo,
                               NULL::TIMESTAMP AS emitido_en, NULL::TINYINT AS validado WHERE false)"""
}

_DECLARED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, {position} AS posicion, '{column.name}' AS columna,
               '{column.declared}' AS tipo_completo, {column.nullable} AS nullable,
               nullif('{column.default}', 'None') AS valor_default, {column.unique} AS is_unique,
               {bool(column.index or column.parent)} AS indexed, count(*) FILTER ({column.name} IS NULL) AS nulos,
               max(length({column.name}::VARCHAR))::INT AS longest
        FROM {STORED_TABLES[table]}"""
    for table, spec in SCHEMA.items()
    for position, column in enumerate(spec.columns, 1)
)

DICT_COLUMNS = rf"""
SELECT tabla, posicion, columna, tipo_completo, split_part(tipo_completo, '(', 1) AS tipo_dato,
       CASE WHEN tipo_dato = 'text' THEN 65535
            WHEN tipo_dato LIKE '%char' THEN regexp_extract(tipo_completo, '\d+')::INT END AS long_max,
       CASE tipo_dato WHEN 'bigint' THEN 19 WHEN 'int' THEN 10 WHEN 'tinyint' THEN 3 END AS precision_num,
       if(nullable, 'YES', 'NO') AS permite_null, valor_default,
       CASE WHEN posicion = 1 THEN 'PRI' WHEN is_unique THEN 'UNI' WHEN indexed THEN 'MUL' END AS tipo_clave,
       CASE WHEN posicion = 1 THEN 'auto_increment'
            WHEN valor_default = 'CURRENT_TIMESTAMP' THEN 'DEFAULT_GENERATED' END AS extra,
       NULL::VARCHAR AS comentario, nulos, if(long_max IS NULL, NULL, longest) AS longitud_observada
FROM ({_DECLARED_COLUMNS})"""

DICT_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{key.name}' AS columna, 'fk_{table}_{key.name}' AS nombre_constraint,
               '{key.parent}' AS tabla_referenciada, 'id' AS columna_referenciada, count({key.name}) AS huerfanos,
               count(DISTINCT {key.name}) AS valores_huerfanos
        FROM {STORED_TABLES[table]} WHERE {key.name} NOT IN (SELECT id FROM {key.parent})"""
    for table, spec in SCHEMA.items()
    for key in spec.foreign_keys
)

DICT_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabla, '{index.name}' AS nombre_indice, {position} AS secuencia,
               starts_with(nombre_indice, 'ix_')::INT AS no_unico, '{column}' AS columna,
               count(DISTINCT value) AS distintos, count(value) - count(DISTINCT value) AS repetidos
        FROM (SELECT {" || '|' || ".join(normalize_key(f"{name}::VARCHAR") for name in index.columns)} AS value
              FROM {STORED_TABLES[table]})"""
    for table, spec in SCHEMA.items()
    for index in spec.indexes
    for position, column in enumerate(index.columns, 1)
)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS tabla, count(*) AS filas FROM {relation}"
    for table, relation in STORED_TABLES.items()
)

DICT_TOTALS = f"""
SELECT 12::BIGINT AS tablas, 81::BIGINT AS columnas, 15::BIGINT AS referencias, 26::BIGINT AS indices,
       (SELECT sum(filas)::BIGINT FROM ({ROW_COUNTS})) AS filas,
       (SELECT sum(huerfanos)::BIGINT FROM ({DICT_FOREIGN_KEYS})) AS huerfanos"""

EXPORT_DATA_DICTIONARY = f"""
SELECT tabla, filas, string_agg(columna, ',' ORDER BY posicion) AS columnas, count(nombre_constraint) AS referencias,
       count(tipo_clave) AS indices, sum(nulos)::BIGINT AS nulos, coalesce(sum(huerfanos), 0)::BIGINT AS huerfanos
FROM ({DICT_COLUMNS}) JOIN ({ROW_COUNTS}) USING (tabla) LEFT JOIN ({DICT_FOREIGN_KEYS}) USING (tabla, columna)
GROUP BY tabla, filas"""
