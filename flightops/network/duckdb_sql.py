"""Recursive DuckDB reference queries for the network analyses. Tests compare the Spark results against these."""

ROUTE_MIN_LEGS = """
WITH RECURSIVE link AS (
    SELECT DISTINCT aerolinea_id, aeropuerto_origen_id AS origen_id, aeropuerto_destino_id AS destino_id FROM vuelo),
walk AS (
    SELECT *, 1 AS legs FROM link
    UNION
    SELECT w.aerolinea_id, w.origen_id, l.destino_id, legs + 1
    FROM walk w JOIN link l ON l.aerolinea_id = w.aerolinea_id AND l.origen_id = w.destino_id
    WHERE legs < (SELECT count(DISTINCT destino_id) FROM link))
SELECT aerolinea_id, origen_id, destino_id, min(legs) AS tramos FROM walk WHERE origen_id <> destino_id GROUP BY ALL"""

EARLIEST_ARRIVALS = """
WITH RECURSIVE usable AS (
    SELECT aeropuerto_origen_id AS origen_id, aeropuerto_destino_id AS destino_id, hora_salida_programada AS leaves,
           llegada_programada AS lands
    FROM vuelo WHERE leaves >= TIMESTAMP '2024-12-01' AND lands > leaves AND resultado IS DISTINCT FROM 'CANCELADO'),
journey AS (
    SELECT origen_id, destino_id, min(lands) AS lands, true AS direct FROM usable GROUP BY origen_id, destino_id
    UNION
    SELECT j.origen_id, f.destino_id, min(f.lands), false
    FROM journey j JOIN usable f ON f.origen_id = j.destino_id AND f.leaves >= j.lands + INTERVAL 45 MINUTE
    GROUP BY j.origen_id, f.destino_id)
SELECT origen_id, destino_id, min(lands) AS llegada, min(lands) FILTER (direct) AS llegada_directa
FROM journey WHERE origen_id <> destino_id GROUP BY origen_id, destino_id"""

AIRPORT_HUB_RANK = """
WITH RECURSIVE size AS (SELECT count(*) AS n FROM aeropuerto),
flow AS (
    SELECT aeropuerto_origen_id AS src, aeropuerto_destino_id AS dst, count(*) AS weight
    FROM ticket_aereo JOIN vuelo v ON v.id = vuelo_id WHERE src <> dst GROUP BY ALL),
matrix AS (
    SELECT src, dst, coalesce(coalesce(weight, 0) / sum(weight) OVER (PARTITION BY src), 1 / (FROM size)) AS share
    FROM (SELECT id AS src, unnest((SELECT list(id) FROM aeropuerto)) AS dst FROM aeropuerto)
    LEFT JOIN flow USING (src, dst)),
score AS (
    SELECT 0 AS step, id, 1 / (FROM size) AS value FROM aeropuerto
    UNION ALL
    SELECT step + 1, dst, 0.15 / (FROM size) + 0.85 * sum(value * share)
    FROM score JOIN matrix ON src = id WHERE step < 20 GROUP BY step, dst)
SELECT id AS aeropuerto_id, codigo_iata, value AS puntuacion FROM score JOIN aeropuerto USING (id) WHERE step = 20"""

PASSENGER_CONTACT_GROUPS = """
WITH RECURSIVE contact AS (
    SELECT * FROM (
        SELECT id, 'mail:' || nullif(lower(trim(email, ' ')), '') AS value FROM pasajero
        UNION ALL SELECT id, 'tel:' || nullif(regexp_replace(telefono, '[^0-9]', '', 'g'), '') FROM pasajero)
    QUALIFY count(*) OVER (PARTITION BY value) <= 20),
reach AS (
    SELECT id, id AS other FROM pasajero
    UNION
    SELECT reach.id, b.id FROM reach JOIN contact a ON a.id = other JOIN contact b ON a.value = b.value),
member AS (
    SELECT id, min(other) AS grupo_id, (SELECT count(*) FROM ticket_aereo WHERE pasajero_id = reach.id) AS tickets
    FROM reach GROUP BY id)
SELECT id AS pasajero_id, grupo_id, count(*) OVER w AS miembros, sum(tickets) OVER w::BIGINT AS tickets_grupo
FROM member WINDOW w AS (PARTITION BY grupo_id)"""
