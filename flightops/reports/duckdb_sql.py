"""Reference DuckDB SQL for each report. The tests compare the Spark job output against these queries."""

from flightops.functions.duckdb_sql import NOW, percent

_LOADS = """(
    SELECT v.*, v.id AS vuelo_id, aeropuerto_origen_id AS origen_id, aeropuerto_destino_id AS destino_id,
           CAST(capacidad_pasajeros AS BIGINT) AS seats,
           (SELECT count(*) FROM ticket_aereo t WHERE t.vuelo_id = v.id) AS sold
    FROM vuelo v)"""

OCCUPANCY_BAND = """CASE WHEN seats <= 0 THEN 'BAJA' WHEN 10 * sold >= 9 * seats THEN 'LLENO'
    WHEN 10 * sold >= 7 * seats THEN 'ALTA' WHEN 2 * sold >= seats THEN 'MEDIA' ELSE 'BAJA' END"""

_TIER = "CASE WHEN n >= 20 THEN 'PLATINUM' WHEN n >= 10 THEN 'GOLD' WHEN n >= 5 THEN 'SILVER' ELSE 'BRONZE' END"

FLIGHT_OCCUPANCY = f"""
SELECT vuelo_id, numero_vuelo, fecha, a.nombre AS aerolinea, capacidad_pasajeros, sold AS pasajeros_registrados,
       seats - sold AS asientos_disponibles, sign(seats) * {percent("sold", "abs(seats)")} AS porcentaje_ocupacion,
       {OCCUPANCY_BAND} AS categoria_ocupacion
FROM {_LOADS} v JOIN aerolinea a ON a.id = v.aerolinea_id"""

TOP_K_OCCUPANCY = f"{FLIGHT_OCCUPANCY} ORDER BY porcentaje_ocupacion DESC NULLS LAST, vuelo_id LIMIT 10"

BAGGAGE_BY_FLIGHT = """
SELECT numero_vuelo, fecha, count(b.id) AS total_equipaje,
       count(*) FILTER (b.estado = 'REGISTRADO') AS equipaje_registrado,
       count(*) FILTER (b.estado = 'EN_TRANSITO') AS equipaje_transito,
       count(*) FILTER (b.estado = 'ENTREGADO') AS equipaje_entregado,
       count(*) FILTER (b.estado = 'PERDIDO') AS equipaje_perdido
FROM vuelo v LEFT JOIN equipaje b ON b.vuelo_id = v.id
GROUP BY v.id, numero_vuelo, fecha"""

_ROUTED = """(
    SELECT v.*, a.nombre AS aerolinea, o.codigo_iata AS origen, d.codigo_iata AS destino
    FROM vuelo v
    JOIN aerolinea a ON a.id = v.aerolinea_id
    JOIN aeropuerto o ON o.id = v.aeropuerto_origen_id
    JOIN aeropuerto d ON d.id = v.aeropuerto_destino_id)"""

TICKET_MANIFEST = f"""
SELECT t.id AS ticket_id, pnr, asiento, estado_ticket, fecha_emision, nombre || ' ' || apellido AS nombre_pasajero,
       documento, email, telefono, check_in, numero_vuelo, fecha AS fecha_vuelo, hora_salida_programada, aerolinea,
       origen, destino
FROM ticket_aereo t JOIN pasajero p ON p.id = t.pasajero_id JOIN {_ROUTED} v ON v.id = t.vuelo_id"""

BOARDING_DETAIL = """
SELECT scan.id AS embarque_id, hora_embarque, scan.estado AS estado_embarque, numero_vuelo, fecha AS fecha_vuelo,
       p.nombre || ' ' || apellido AS pasajero, documento, asiento, identificador AS puerta, hall.nombre AS terminal,
       a.nombre AS aerolinea
FROM embarque scan
JOIN vuelo v ON v.id = scan.vuelo_id
JOIN aerolinea a ON a.id = v.aerolinea_id
JOIN ticket_aereo t ON t.id = scan.ticket_aereo_id
JOIN pasajero p ON p.id = t.pasajero_id
JOIN puerta gate ON gate.id = scan.puerta_id
JOIN terminal hall ON hall.id = gate.terminal_id"""

FLIGHT_DETAIL = f"""
SELECT v.id AS vuelo_id, numero_vuelo, fecha, hora_salida_programada, llegada_programada, aerolinea, modelo, origen,
       destino, identificador AS puerta, hall.nombre AS terminal, v.capacidad_pasajeros, resultado
FROM {_ROUTED} v
JOIN aeronave n ON n.id = v.aeronave_id
LEFT JOIN puerta gate ON gate.id = v.puerta_id
LEFT JOIN terminal hall ON hall.id = gate.terminal_id"""

VIEW_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS vista, count(*) AS filas, count(DISTINCT numero_vuelo) AS numeros,
               min({day}) AS primera_fecha, max({day}) AS ultima_fecha FROM ({view})"""
    for name, view, day in (
        ("vista_ocupacion_vuelos", FLIGHT_OCCUPANCY, "fecha"),
        ("vista_equipaje_vuelo", BAGGAGE_BY_FLIGHT, "fecha"),
        ("vista_tickets_pasajeros", TICKET_MANIFEST, "fecha_vuelo"),
        ("vista_embarques_detalle", BOARDING_DETAIL, "fecha_vuelo"),
        ("vista_vuelos_completos", FLIGHT_DETAIL, "fecha"),
    )
)

EXPORT_DAILY_MANIFESTS = f"""
SELECT fecha_vuelo, count(*) AS filas, count(DISTINCT documento) AS documentos,
       count(*) FILTER (coalesce(asiento, '') = '') AS sin_asiento,
       first(ticket_id ORDER BY hora_salida_programada, ticket_id) AS primer_ticket
FROM ({TICKET_MANIFEST}) GROUP BY fecha_vuelo"""

EXPORT_AUDIT_TRAILS = """
SELECT id, nullif(quien, '') AS quien, nullif(que, '') AS que, entidad_id, nullif(accion, '') AS accion,
       nullif(detalles, '') AS detalles, ts
FROM log_cambios"""

SEARCH_FLIGHTS = """
SELECT v.id, numero_vuelo, fecha, hora_salida_programada, o.ciudad AS origen, d.ciudad AS destino, resultado,
       capacidad_pasajeros
FROM vuelo v JOIN aeropuerto o ON o.id = aeropuerto_origen_id JOIN aeropuerto d ON d.id = aeropuerto_destino_id
WHERE aerolinea_id = 1 AND year(fecha) = 2024
ORDER BY fecha, hora_salida_programada"""

FLIGHT_STATS = f"""
SELECT vuelo_id, total_pasajeros, total_equipaje, check_in_completados,
       coalesce({percent("total_pasajeros", "seats")}, 0) AS porcentaje_ocupacion
FROM (
    SELECT f.id AS vuelo_id,
           (SELECT count(*) FROM ticket_aereo WHERE vuelo_id = f.id) AS total_pasajeros,
           (SELECT count(*) FROM equipaje WHERE vuelo_id = f.id) AS total_equipaje,
           (SELECT count(*) FROM ticket_aereo
            WHERE vuelo_id = f.id AND pasajero_id IN (SELECT id FROM pasajero WHERE check_in = 1))
               AS check_in_completados,
           (SELECT CAST(capacidad_pasajeros AS BIGINT) FROM vuelo WHERE id = f.id) AS seats
    FROM (SELECT id FROM vuelo UNION SELECT vuelo_id FROM ticket_aereo UNION SELECT vuelo_id FROM equipaje) f)"""

CLASSIFY_FLIGHTS = f"""
SELECT vuelo_id, ['SIN_RESERVAS', 'BAJA_DEMANDA', 'MEDIA_DEMANDA', 'ALTA_DEMANDA',
       'COMPLETO'][step + 1] AS clasificacion,
       CASE WHEN step = 0 THEN 'No hay reservas para este vuelo'
            ELSE printf('%s. Ocupación: %.2f%%',
                   ['Baja demanda', 'Demanda media', 'Alta demanda', 'Vuelo lleno'][step], pct)
       END AS mensaje
FROM (
    SELECT vuelo_id, coalesce({percent("sold", "seats")}, 0) AS pct,
           (pct > 0)::INT + (pct >= 50)::INT + (pct >= 80)::INT + (pct >= 95)::INT AS step
    FROM {_LOADS})"""

FREQUENT_FLYERS = f"""
SELECT pasajero_id, nombre || ' ' || apellido AS nombre_completo, n AS total_vuelos, {_TIER} AS categoria
FROM (SELECT pasajero_id, count(*) AS n FROM ticket_aereo GROUP BY ALL) JOIN pasajero ON id = pasajero_id
WHERE n >= 3 ORDER BY n DESC"""


def _route_ratings(capacity: str) -> str:
    return f"""
    SELECT origen_id, destino_id, total_vuelos, coalesce({percent("passengers", "capacity")}, 0) AS promedio_ocupacion,
           passengers AS total_pasajeros,
           CASE WHEN promedio_ocupacion >= 80 THEN 'ALTA' WHEN promedio_ocupacion >= 60 THEN 'MEDIA'
                WHEN promedio_ocupacion >= 40 THEN 'BAJA' ELSE 'NO_RENTABLE' END AS rentabilidad
    FROM (
        SELECT origen_id, destino_id, count(*) FILTER (recent) AS total_vuelos,
               coalesce(sum(sold) FILTER (recent), 0)::BIGINT AS passengers, sum({capacity}) FILTER (recent) AS capacity
        FROM (SELECT *, fecha >= DATE '2024-12-16' AS recent FROM {_LOADS}) GROUP BY ALL)"""


ROUTE_PROFITABILITY = _route_ratings("seats * greatest(sold, 1)")
ROUTE_PROFITABILITY_PER_FLIGHT = _route_ratings("seats")

TABLE_FUNCTION_CALLS = f"""
WITH asked(vuelo_id) AS (VALUES (1), (-1))
SELECT 'search_flights' AS funcion, id, capacidad_pasajeros::BIGINT AS cantidad, destino AS etiqueta
FROM ({SEARCH_FLIGHTS})
UNION ALL SELECT 'flight_stats', vuelo_id, coalesce(total_pasajeros, 0), NULL
FROM asked LEFT JOIN ({FLIGHT_STATS}) USING (vuelo_id)
UNION ALL SELECT 'classify_flights', vuelo_id, NULL, coalesce(mensaje, 'No hay reservas para este vuelo')
FROM asked LEFT JOIN ({CLASSIFY_FLIGHTS}) USING (vuelo_id)
UNION ALL SELECT 'frequent_flyers', pasajero_id, total_vuelos, categoria FROM ({FREQUENT_FLYERS})
UNION ALL SELECT 'route_profitability', 1, coalesce(max(total_pasajeros), 0), coalesce(max(rentabilidad), 'NO_RENTABLE')
FROM ({ROUTE_PROFITABILITY}) WHERE origen_id = 1 AND destino_id = 2"""

OVERBOOKED_TICKETS = """
SELECT t.id AS ticket_id, vuelo_id, pasajero_id, estado_ticket,
       row_number() OVER (PARTITION BY vuelo_id ORDER BY fecha_emision, t.id) AS puesto, capacidad_pasajeros
FROM ticket_aereo t JOIN vuelo v ON v.id = vuelo_id
QUALIFY puesto > capacidad_pasajeros"""

SEAT_CONFLICTS = """
SELECT vuelo_id, seat AS asiento, count(*) AS tickets, count(DISTINCT pasajero_id) AS pasajeros,
       first(id ORDER BY fecha_emision, id) AS primer_ticket
FROM (SELECT *, upper(trim(asiento, ' ')) AS seat FROM ticket_aereo)
WHERE seat <> '' GROUP BY vuelo_id, seat HAVING count(*) > 1"""

PASSENGER_CONNECTIONS = """
WITH leg AS (SELECT t.id AS ticket_id, pasajero_id, v.* FROM ticket_aereo t JOIN vuelo v ON v.id = vuelo_id)
SELECT a.ticket_id, a.pasajero_id, b.ticket_id AS siguiente_ticket_id, a.aeropuerto_destino_id AS aeropuerto_id,
       b.aeropuerto_destino_id AS destino_final_id,
       date_sub('minute', a.llegada_programada, b.hora_salida_programada) AS minutos_espera
FROM leg a JOIN leg b
  ON a.pasajero_id = b.pasajero_id AND a.id <> b.id AND b.aeropuerto_origen_id = a.aeropuerto_destino_id
 AND b.hora_salida_programada > a.llegada_programada
 AND b.hora_salida_programada <= a.llegada_programada + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY a.ticket_id ORDER BY b.hora_salida_programada, b.ticket_id) = 1"""

FREQUENT_FLYER_TIER_HISTORY = f"""
SELECT pasajero_id, {_TIER} AS categoria, id AS ticket_id, fecha_emision AS desde,
       lead(fecha_emision) OVER (PARTITION BY pasajero_id ORDER BY n) AS hasta
FROM (SELECT *, row_number() OVER (PARTITION BY pasajero_id ORDER BY fecha_emision, id) AS n FROM ticket_aereo)
WHERE n IN (1, 5, 10, 20) AND pasajero_id IN (SELECT id FROM pasajero)"""

FLIGHT_CLOSEOUT = f"""
WITH ticket AS (
    SELECT t.id, vuelo_id, check_in,
           (SELECT min(hora_embarque) FROM embarque e
            WHERE estado = 'OK' AND e.ticket_aereo_id = t.id AND e.vuelo_id = t.vuelo_id) AS boarded
    FROM ticket_aereo t LEFT JOIN pasajero p ON p.id = pasajero_id)
SELECT v.id AS vuelo_id, count(t.id) AS tickets, count(boarded) AS embarcados,
       count(t.id) - count(boarded) AS no_presentados,
       count(*) FILTER (boarded IS NULL AND check_in = 1) AS no_presentados_con_check_in,
       min(boarded) AS primer_embarque,
       list(boarded ORDER BY boarded NULLS LAST)[(count(boarded) + 1) // 2] AS mitad_embarcada,
       max(boarded) AS ultimo_embarque
FROM vuelo v LEFT JOIN ticket t ON t.vuelo_id = v.id
WHERE hora_salida_programada < {NOW} GROUP BY v.id"""

BAGGAGE_RECONCILIATION = f"""
SELECT * FROM (
    SELECT b.id AS equipaje_id, tag, b.ticket_aereo_id, b.vuelo_id, b.estado, pasajero_id,
           CASE WHEN t.id IS NULL THEN 'SIN_TICKET' WHEN v.id IS NULL THEN 'SIN_VUELO'
                WHEN t.vuelo_id <> b.vuelo_id THEN 'OTRO_VUELO'
                WHEN hora_salida_programada < {NOW} AND NOT EXISTS (
                    FROM embarque e WHERE e.estado = 'OK' AND e.ticket_aereo_id = t.id AND e.vuelo_id = v.id)
                THEN 'SIN_EMBARQUE' END AS hallazgo
    FROM equipaje b LEFT JOIN ticket_aereo t ON t.id = b.ticket_aereo_id LEFT JOIN vuelo v ON v.id = b.vuelo_id)
WHERE hallazgo IS NOT NULL"""

BOARDING_EXCEPTIONS = """
SELECT e.id AS embarque_id, e.vuelo_id, ticket_aereo_id, t.id IS NULL AS sin_ticket,
       coalesce(t.vuelo_id <> e.vuelo_id, false) AS otro_vuelo,
       row_number() OVER (PARTITION BY ticket_aereo_id, e.vuelo_id ORDER BY hora_embarque, e.id) > 1 AS repetido,
       coalesce(v.puerta_id <> e.puerta_id, false) AS otra_puerta
FROM embarque e LEFT JOIN ticket_aereo t ON t.id = ticket_aereo_id LEFT JOIN vuelo v ON v.id = e.vuelo_id
WHERE e.estado = 'OK'
QUALIFY sin_ticket OR otro_vuelo OR repetido OR otra_puerta"""

TERMINAL_PEAK_BOARDINGS = """
SELECT terminal_id, hora_embarque::DATE AS dia, nombre AS terminal, count(*) AS embarques,
       count(DISTINCT puerta_id) AS puertas, max(crowd) AS pico,
       first(hora_embarque ORDER BY crowd DESC, hora_embarque) AS fin_pico
FROM (
    SELECT terminal_id, nombre, puerta_id, hora_embarque,
           count(*) OVER (PARTITION BY terminal_id ORDER BY epoch_us(hora_embarque)
                          RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS crowd
    FROM embarque JOIN puerta gate ON gate.id = puerta_id JOIN terminal hall ON hall.id = terminal_id)
GROUP BY terminal_id, dia, nombre"""

LOST_BAGGAGE_CLAIMS = f"""
WITH rate AS (
    SELECT aeropuerto_origen_id, aeropuerto_destino_id,
           {percent("count(*) FILTER (estado = 'PERDIDO')", "count(*)")} AS porcentaje_perdido_ruta
    FROM equipaje JOIN vuelo v ON v.id = vuelo_id GROUP BY ALL),
owner AS (SELECT *, (SELECT count(*) FROM ticket_aereo WHERE pasajero_id = p.id) AS n FROM pasajero p)
SELECT b.id AS equipaje_id, tag, b.vuelo_id, pasajero_id, nombre || ' ' || apellido AS pasajero, email, telefono,
       CASE WHEN n IS NOT NULL THEN {_TIER} END AS categoria, porcentaje_perdido_ruta
FROM equipaje b
LEFT JOIN ticket_aereo t ON t.id = ticket_aereo_id
LEFT JOIN owner ON owner.id = pasajero_id
LEFT JOIN vuelo v ON v.id = b.vuelo_id
LEFT JOIN rate USING (aeropuerto_origen_id, aeropuerto_destino_id)
WHERE estado = 'PERDIDO'"""

GATE_CONFLICTS = """
SELECT id AS vuelo_id, puerta_id, hora_salida_programada, count(*) AS conflictos, min(apart) AS segundos_al_mas_cercano
FROM (
    SELECT a.*, abs(date_sub('second', a.hora_salida_programada, b.hora_salida_programada)) AS apart
    FROM vuelo a JOIN vuelo b ON a.puerta_id = b.puerta_id AND a.id <> b.id)
WHERE apart < 45 * 60 GROUP BY ALL"""

AIRCRAFT_ROTATIONS = """
SELECT v.id AS vuelo_id, aeronave_id, lag(v.id) OVER w AS vuelo_anterior_id,
       date_sub('second', lag(llegada_programada) OVER w, hora_salida_programada) AS segundos_en_tierra,
       coalesce(lag(aeropuerto_destino_id) OVER w <> aeropuerto_origen_id, false) AS salto,
       coalesce(max(llegada_programada) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                > hora_salida_programada, false) AS solape,
       v.capacidad_pasajeros::BIGINT - n.capacidad_pasajeros AS diferencia_capacidad
FROM vuelo v JOIN aeronave n ON n.id = aeronave_id
WINDOW w AS (PARTITION BY aeronave_id ORDER BY hora_salida_programada, v.id)"""

AIRPORT_DAILY_TRAFFIC = f"""
SELECT aeropuerto_id, dia, codigo_iata, sum(out)::BIGINT AS salidas, sum(1 - out)::BIGINT AS llegadas,
       sum(out * sold)::BIGINT AS pasajeros_salida, sum((1 - out) * sold)::BIGINT AS pasajeros_llegada
FROM (
    SELECT origen_id AS aeropuerto_id, hora_salida_programada::DATE AS dia, 1 AS out, sold FROM {_LOADS}
    UNION ALL SELECT destino_id, llegada_programada::DATE, 0, sold FROM {_LOADS})
JOIN aeropuerto ON id = aeropuerto_id GROUP BY ALL"""

AIRLINE_MONTHLY_SCORECARD = f"""
SELECT aerolinea_id, coalesce(period, 'TOTAL') AS mes, count(*) AS vuelos, sum(seats)::BIGINT AS asientos,
       sum(sold)::BIGINT AS tickets, {percent("sum(sold)", "sum(seats)")} AS porcentaje_ocupacion,
       sum(scans)::BIGINT AS embarques, sum(bags)::BIGINT AS equipajes, sum(lost)::BIGINT AS perdidos
FROM (
    SELECT *, strftime(fecha, '%Y-%m') AS period,
           (SELECT count(*) FROM embarque e WHERE e.vuelo_id = v.id AND estado = 'OK') AS scans,
           (SELECT count(*) FROM equipaje b WHERE b.vuelo_id = v.id) AS bags,
           (SELECT count(*) FROM equipaje b WHERE b.vuelo_id = v.id AND estado = 'PERDIDO') AS lost
    FROM {_LOADS} v WHERE aerolinea_id IN (SELECT id FROM aerolinea))
GROUP BY aerolinea_id, ROLLUP (period)"""

ROUTE_DEMAND_TREND = f"""
WITH weekly AS (
    SELECT origen_id, destino_id, date_trunc('week', fecha)::DATE AS semana, count(*) AS vuelos,
           sum(sold)::BIGINT AS tickets, sum(seats) AS capacity
    FROM {_LOADS} GROUP BY ALL)
SELECT origen_id, destino_id, w.semana, w.vuelos, w.tickets,
       w.tickets - coalesce(max(p.tickets) FILTER (p.semana = w.semana - 7), 0) AS cambio,
       {percent("sum(p.tickets)", "sum(p.capacity)")} AS ocupacion_4_semanas
FROM weekly w JOIN weekly p USING (origen_id, destino_id)
WHERE p.semana BETWEEN w.semana - 21 AND w.semana
GROUP BY origen_id, destino_id, w.semana, w.vuelos, w.tickets"""

TOP_ROUTES_PER_AIRLINE = f"""
SELECT aerolinea_id,
       row_number() OVER (PARTITION BY aerolinea_id ORDER BY tickets DESC, origen_id, destino_id)::INT AS puesto,
       origen_id, destino_id, tickets, pasajeros,
       {percent("tickets", "sum(tickets) OVER (PARTITION BY aerolinea_id)")} AS porcentaje
FROM (
    SELECT aerolinea_id, aeropuerto_origen_id AS origen_id, aeropuerto_destino_id AS destino_id, count(*) AS tickets,
           count(DISTINCT pasajero_id) AS pasajeros
    FROM ticket_aereo JOIN vuelo v ON v.id = vuelo_id
    WHERE aerolinea_id IN (SELECT id FROM aerolinea) GROUP BY ALL)
QUALIFY puesto <= 5"""

BOOKING_CURVE = f"""
SELECT origen_id, destino_id, dias_antes, sum(early)::BIGINT AS tickets, sum(seats)::BIGINT AS asientos,
       {percent("sum(early)", "sum(seats)")} AS porcentaje_ocupacion
FROM (
    SELECT *, (SELECT count(*) FROM ticket_aereo t
               WHERE t.vuelo_id = v.id AND fecha_emision::DATE <= fecha - dias_antes) AS early
    FROM (SELECT *, unnest([60, 30, 14, 7, 1, 0]) AS dias_antes FROM {_LOADS} WHERE fecha < {NOW}) v)
GROUP BY ALL"""

AUDIT_ENTITY_HISTORY = """
SELECT *, CASE que WHEN 'vuelo' THEN entidad_id IN (SELECT id FROM vuelo)
                   WHEN 'pasajero' THEN entidad_id IN (SELECT id FROM pasajero)
                   WHEN 'ticket_aereo' THEN entidad_id IN (SELECT id FROM ticket_aereo)
                   WHEN 'embarque' THEN entidad_id IN (SELECT id FROM ticket_aereo)
                   WHEN 'equipaje' THEN entidad_id IN (SELECT id FROM equipaje)
                   WHEN 'aeronave' THEN entidad_id IN (SELECT id FROM aeronave)
                   WHEN 'puerta' THEN entidad_id IN (SELECT id FROM puerta) END AS existe
FROM (
    SELECT que, entidad_id, count(*) AS entradas, count(DISTINCT quien) AS operadores, min(ts) AS primer_ts,
           max(ts) AS ultimo_ts, last(accion ORDER BY ts, id) AS ultima_accion,
           last(quien ORDER BY ts, id) AS ultimo_operador
    FROM log_cambios GROUP BY que, entidad_id)"""

AUDIT_DAILY_ACTIVITY = """
SELECT ts::DATE AS dia, que, accion, count(*) AS entradas,
       count(DISTINCT (quien, entidad_id, detalles, ts)) AS distintas,
       count(*) FILTER (quien = 'SISTEMA') AS del_sistema, count(DISTINCT quien) AS operadores,
       count(DISTINCT entidad_id) AS entidades
FROM log_cambios GROUP BY dia, que, accion"""

_FLIGHT = "v.id AS vuelo_id, numero_vuelo, fecha"

BOARDED_WITHOUT_GATE = f"""
SELECT {_FLIGHT}, tiempo_embarque FROM vuelo v
WHERE resultado = 'A_TIEMPO' AND capacidad_pasajeros > 0 AND puerta_id IS NULL AND tiempo_embarque IS NOT NULL"""

FLIGHTS_OF_THE_YEAR = f"SELECT {_FLIGHT} FROM vuelo v WHERE year(fecha) = 2024"

RECENT_AND_COMING_FLIGHTS = (
    f"SELECT {_FLIGHT} FROM vuelo v WHERE fecha >= DATE '2024-12-16'"
)

RECENT_CAPACITY = """
SELECT sum(capacidad_pasajeros)::BIGINT AS asientos, count(puerta_id) AS con_puerta
FROM vuelo WHERE fecha >= DATE '2024-12-16'"""

DEPARTURE_BOARD = f"""
SELECT {_FLIGHT}, puerta_id, hora_salida_programada FROM vuelo v
ORDER BY fecha DESC, puerta_id NULLS FIRST, hora_salida_programada, id"""

BAG_OWNERS = f"""
SELECT tag, pnr, p.nombre || ' ' || apellido AS pasajero, {_FLIGHT}, a.nombre AS aerolinea, modelo
FROM equipaje b
JOIN ticket_aereo t ON t.id = ticket_aereo_id
JOIN pasajero p ON p.id = pasajero_id
JOIN vuelo v ON v.id = b.vuelo_id
JOIN aerolinea a ON a.id = v.aerolinea_id
JOIN aeronave n ON n.id = aeronave_id"""

FLIGHT_COUNTRIES = f"""
SELECT {_FLIGHT}, o.pais AS origen, d.pais AS destino, o.pais <> d.pais AS internacional
FROM vuelo v JOIN aeropuerto o ON o.id = aeropuerto_origen_id JOIN aeropuerto d ON d.id = aeropuerto_destino_id"""

HOLD_LISTS = f"SELECT {_FLIGHT}, tag, estado FROM vuelo v LEFT JOIN equipaje b ON b.vuelo_id = v.id"

SCANS_ON_BOOKED_FLIGHT = """
SELECT id, ticket_aereo_id, vuelo_id, hora_embarque FROM embarque e
WHERE EXISTS (FROM ticket_aereo t WHERE t.id = e.ticket_aereo_id AND t.vuelo_id = e.vuelo_id)"""

ASSIGNED_AIRCRAFT = f"""
SELECT {_FLIGHT}, v.capacidad_pasajeros, modelo, n.capacidad_pasajeros AS capacidad_aeronave
FROM vuelo v LEFT JOIN aeronave n ON n.id = aeronave_id"""

CHECKED_IN_TICKETS = """
SELECT count(*) AS tickets FROM ticket_aereo WHERE pasajero_id IN (SELECT id FROM pasajero WHERE check_in = 1)"""

FLEET_USAGE = """
SELECT n.aerolinea_id, modelo, count(v.id) AS vuelos FROM aeronave n LEFT JOIN vuelo v
  ON aeronave_id = n.id GROUP BY ALL"""

TICKET_STATUSES = """
SELECT vuelo_id, count(*) FILTER (estado_ticket = 'EMITIDO') AS emitidos,
       count(*) FILTER (estado_ticket = 'CONFIRMADO') AS confirmados,
       count(*) FILTER (estado_ticket = 'CANCELADO') AS cancelados,
       count(*) FILTER (estado_ticket = 'EN_ESPERA') AS en_espera
FROM ticket_aereo GROUP BY vuelo_id"""

REPEATED_FLIGHT_NUMBERS = "SELECT numero_vuelo, fecha, count(*) AS vuelos FROM vuelo GROUP BY ALL HAVING count(*) > 1"

AUDITED_KINDS = (
    "SELECT que, count(DISTINCT entidad_id) AS entidades FROM log_cambios GROUP BY que"
)

MAILING_LIST = """
SELECT id AS pasajero_id, nombre || ' ' || apellido || ' <' || email || '>' AS destinatario FROM pasajero"""

SEAT_ASSIGNMENT_RATES = f"""
SELECT vuelo_id, {percent("count(asiento)", "count(*)")} AS porcentaje_con_asiento
FROM ticket_aereo GROUP BY vuelo_id"""

BAND_COMPARISON = f"""
SELECT {OCCUPANCY_BAND} AS categoria_ocupacion, clasificacion, count(*) AS vuelos
FROM {_LOADS} JOIN ({CLASSIFY_FLIGHTS}) USING (vuelo_id) GROUP BY ALL"""

ON_TIME_PERFORMANCE = f"""
SELECT nivel, clave, strftime(fecha, '%Y-%m') AS mes, count(*) AS vuelos,
       count(*) FILTER (resultado = 'A_TIEMPO') AS a_tiempo, count(*) FILTER (resultado = 'DEMORADO') AS demorados,
       count(*) FILTER (resultado = 'DESVIADO') AS desviados, count(*) FILTER (resultado = 'CANCELADO') AS cancelados,
       vuelos - a_tiempo - demorados - desviados - cancelados AS sin_dato,
       coalesce(sum(sold) FILTER (resultado IN ('DEMORADO', 'DESVIADO', 'CANCELADO')), 0)::BIGINT AS tickets_afectados,
       {percent("a_tiempo", "(vuelos - sin_dato)")} AS porcentaje_puntual
FROM {_LOADS} v,
     (VALUES ('aerolinea', aerolinea_id), ('origen', origen_id), ('hora', hour(hora_salida_programada))) l(nivel, clave)
WHERE hora_salida_programada < {NOW} GROUP BY nivel, clave, mes"""

# Assign seats sequentially: each ticket gets the seat after the previous ticket's, skipping ahead if needed to the
# first seat that departs after its cancelled flight.
REBOOK_CANCELLED_FLIGHTS = f"""
WITH RECURSIVE seat AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY leaves, id) AS nth
    FROM (SELECT [origen_id, destino_id] AS route, id, hora_salida_programada AS leaves,
                 unnest(range(least(seats - sold, (SELECT count(*) FROM ticket_aereo))))
          FROM {_LOADS} WHERE resultado IS DISTINCT FROM 'CANCELADO')),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY leaves, fecha_emision, id) AS turn,
           (SELECT count(*) FROM seat s WHERE s.route = d.route AND s.leaves <= d.leaves) AS gone
    FROM (SELECT t.*, [aeropuerto_origen_id, aeropuerto_destino_id] AS route, hora_salida_programada AS leaves
          FROM ticket_aereo t JOIN vuelo v ON v.id = vuelo_id
          WHERE resultado = 'CANCELADO' AND estado_ticket <> 'CANCELADO') d),
served(route, turn, nth) AS (
    SELECT route, turn, gone + 1 FROM queue WHERE turn = 1 UNION ALL
    SELECT q.route, q.turn, greatest(nth, gone) + 1
    FROM served s JOIN queue q ON q.route = s.route AND q.turn = s.turn + 1)
SELECT q.id AS ticket_id, pasajero_id, vuelo_id, s.id AS nuevo_vuelo_id,
       date_sub('minute', q.leaves, s.leaves) AS minutos_retraso
FROM queue q JOIN served USING (route, turn) LEFT JOIN seat s USING (route, nth)"""
