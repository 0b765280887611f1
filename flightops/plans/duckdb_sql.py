"""DuckDB reference queries for each load and check. The tests compare the Spark jobs' output against these."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from flightops.airport import (
    AUDIT_LOG,
    BAG,
    BOARDING,
    BOARDING_PASS,
    FLIGHT,
    GATE,
    MASTER_TABLES,
    PASSENGER,
    RELATED_TABLES,
    SCHEMA,
    TICKET,
)
from flightops.dictionary.duckdb_sql import STORED_TABLES
from flightops.functions.duckdb_sql import (
    NOW,
    normalize_key,
    select_raw_rows,
    parse_cell,
    safe_bool,
    safe_datetime,
    safe_int,
    select_typed_rows,
)
from flightops.plans.requests import BOARDING_REQUEST, FLIGHT_REQUEST
from flightops.presets import ARCHIVE_BEFORE
from flightops.reports.duckdb_sql import FLIGHT_OCCUPANCY
from flightops.schema import CREATED_AT, ID, ColumnSpec, TableSpec


def _union_all(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(selects)


def _coalesce_with_default(column: ColumnSpec, *values: str) -> str:
    """Build an expression that coalesces ``values``, falling back to the column's default."""
    default = (
        NOW
        if column.base_type == "datetime"
        else f"CAST({column.default!r} AS {column.base_type})"
    )
    return f"coalesce({', '.join([*values, 'NULL' if column.default is None else default])}) AS {column.name}"


def _new_row(spec: TableSpec) -> str:
    return ", ".join(
        _coalesce_with_default(c, "NULL" if c.name == CREATED_AT else c.name)
        for c in spec.columns
    )


class LoadSteps:
    """Builds a load query as a chain of common table expressions (CTEs).

    ``tables`` maps each table to the relation holding its current rows. ``judged`` maps it to the CTE of validated
    source rows with their ``verdict``, ``motivo`` and final ``id``. ``confirmed`` is a SQL condition that is false
    once a master phase has failed, in which case no changes are applied.
    """

    def __init__(self, tables: Mapping[str, str] = STORED_TABLES) -> None:
        self._steps: list[str] = []
        self.tables = dict(tables)
        self.judged: dict[str, str] = {}
        self.confirmed = "true"

    def query(self, build_select: Callable[[LoadSteps], str]) -> str:
        return "WITH " + ",\n".join(self._steps) + "\n" + build_select(self)

    def everything(self) -> LoadSteps:
        return self.masters().tickets().related()

    def masters(
        self,
        specs: Iterable[TableSpec] = MASTER_TABLES,
        sources: Mapping[str, str] | None = None,
    ) -> LoadSteps:
        known_ids = dict(self.tables)
        for spec in specs:
            target = self.tables[spec.name]
            key = spec.unique_key
            fk_violations = {
                c.name: f"{c.name} IS NOT NULL AND {c.name} NOT IN (SELECT id FROM {known_ids[c.parent]})"
                for c in spec.foreign_keys
            }
            is_orphan = {
                GATE.name: fk_violations.get("terminal_id"),
                FLIGHT.name: " OR ".join(
                    f"({check} AND {name} <> 0)"
                    for name, check in fk_violations.items()
                    if name != "puerta_id"
                ),
            }.get(spec.name, "false")
            error_checks = [
                "missing",
                "mistyped",
                "too_long",
                *(f"({check})" for check in fk_violations.values()),
            ]
            if key:
                normalized_key = normalize_key(f"raw.{key.name}")
                error_checks.append(
                    f"{normalized_key} IN (SELECT {normalize_key(key.name)} FROM {target})"
                )
                error_checks.append(
                    f"seq > min(seq) FILTER (NOT orphan AND NOT skipped) OVER (PARTITION BY {normalized_key})"
                )
            self._judge(
                spec,
                f"""SELECT *, CASE WHEN orphan THEN 'huerfana' WHEN skipped THEN 'saltada'
                                   WHEN {" OR ".join(error_checks)} THEN 'invalida' ELSE 'nueva' END AS verdict
                    FROM (SELECT *, blank OR (id IS NOT NULL AND (id IN (SELECT id FROM {target})
                                 OR seq > min(seq) FILTER (NOT orphan) OVER (PARTITION BY id))) AS skipped
                          FROM (SELECT *, {is_orphan} AS orphan
                                FROM {select_typed_rows(spec, (sources or {}).get(spec.name))}))""",
                numbered="verdict IN ('nueva', 'invalida')",
            )
            candidate_ids = f"SELECT id FROM {self.judged[spec.name]} WHERE verdict IN ('nueva', 'invalida')"
            known_ids[spec.name] = (
                f"(SELECT id FROM {target} UNION ALL {candidate_ids})"
            )
        statuses_sql = _union_all(
            f"SELECT verdict FROM {self.judged[spec.name]}" for spec in specs
        )
        all_valid_cte = self._step(
            f"SELECT count(*) = 0 AS ok FROM ({statuses_sql}) WHERE verdict = 'invalida'"
        )
        self.confirmed = f"(SELECT ok FROM {all_valid_cte})"
        for spec in specs:
            self._store(
                spec,
                f"SELECT {_new_row(spec)} FROM {self.judged[spec.name]} WHERE verdict = 'nueva'",
            )
        return self

    def tickets(self) -> LoadSteps:
        target = self.tables[TICKET.name]
        self.judged[TICKET.name] = validated_cte = self._step(
            f"""
            SELECT * REPLACE (CASE WHEN verdict = 'insertada' THEN (SELECT coalesce(max(id), 0) FROM {target})
                                   + count(*) FILTER (verdict = 'insertada') OVER (ORDER BY seq) ELSE old.id END AS id)
            FROM (
                SELECT *, CASE WHEN hidden THEN 'saltada' WHEN motivo IS NOT NULL THEN 'rechazada'
                               WHEN old.id IS NULL THEN 'insertada' ELSE 'actualizada' END AS verdict
                FROM (
                    SELECT *, CASE WHEN hidden THEN NULL WHEN fault IS NOT NULL THEN fault
                                   WHEN seq > min(seq) FILTER (NOT hidden AND fault IS NULL)
                                              OVER (PARTITION BY {normalize_key("pnr")}) THEN 'unico' END AS motivo
                    FROM (
                        SELECT l.*, l.id AS delivered_id, old, seq > min(seq) OVER (PARTITION BY raw.pnr) AS hidden,
                               CASE WHEN NOT {self._resolves(TICKET)} THEN 'referencia'
                                    WHEN l.pnr IS NULL OR l.estado_ticket IS NULL OR too_long
                                         OR (old.id IS NULL AND l.fecha_emision IS NULL) THEN 'valor' END AS fault
                        FROM {select_typed_rows(TICKET)} l
                        LEFT JOIN {target} old ON {normalize_key("old.pnr")} = {normalize_key("l.pnr")})))"""
        )
        self._store(
            TICKET,
            f"""SELECT id, coalesce(old.pnr, pnr) AS pnr, pasajero_id, vuelo_id, asiento, estado_ticket,
                       coalesce(old.fecha_emision, fecha_emision) AS fecha_emision,
                       coalesce(old.creado_en, {NOW}) AS creado_en
                FROM {validated_cte} WHERE verdict IN ('insertada', 'actualizada')""",
        )
        return self

    def related(self, specs: Iterable[TableSpec] = RELATED_TABLES) -> LoadSteps:
        for spec in specs:
            if spec.name == AUDIT_LOG.name:
                self._audit_entries(spec)
            else:
                self._upsert(spec)
        return self

    def _audit_entries(self, spec: TableSpec) -> None:
        self._judge(
            spec,
            f"""SELECT *, CASE WHEN skipped THEN 'saltada' WHEN invalid THEN 'rechazada'
                       ELSE 'insertada' END AS verdict,
                          CASE WHEN verdict = 'rechazada' THEN 'valor' END AS motivo
                FROM (SELECT *, missing OR mistyped OR too_long AS invalid,
                             blank OR (id IS NOT NULL AND (id IN (SELECT id FROM {self.tables[spec.name]})
                             OR seq > min(seq) FILTER (NOT invalid) OVER (PARTITION BY id))) AS skipped
                      FROM {select_typed_rows(spec)})""",
        )
        self._store(
            spec,
            f"SELECT {_new_row(spec)} FROM {self.judged[spec.name]} WHERE verdict = 'insertada'",
        )

    def _upsert(self, spec: TableSpec) -> None:
        target = self.tables[spec.name]
        key = spec.unique_key
        checked_sql = f"""SELECT l.*, CASE WHEN NOT {self._resolves(spec)} THEN 'referencia'
                                       WHEN mistyped OR too_long THEN 'valor' END AS fault
                      FROM {select_typed_rows(spec)} l"""
        key_check_sql = f"SELECT *, false AS taken FROM ({checked_sql})"
        if key:
            key_check_sql = f"""
                SELECT l.*, l.{key.name} IS NOT NULL
                       AND CASE WHEN holder.id IS NOT NULL THEN holder.id IS DISTINCT FROM l.id
                       ELSE seq <> first_value(seq) OVER w
                              AND coalesce(l.id <> first_value(l.id) OVER w, true) END AS taken
                FROM ({checked_sql}) l LEFT JOIN {target} holder
                  ON {normalize_key(f"holder.{key.name}")} = {normalize_key(f"l.{key.name}")}
                WINDOW w AS (PARTITION BY fault, {normalize_key(f"l.{key.name}")} ORDER BY seq)"""
        self._judge(
            spec,
            f"""SELECT *, CASE WHEN fault IS NOT NULL THEN fault WHEN missing AND NOT known THEN 'valor'
                               WHEN taken THEN 'unico' END AS motivo,
                          CASE WHEN motivo IS NOT NULL THEN 'rechazada' WHEN known THEN 'actualizada'
                               ELSE 'insertada' END AS verdict
                FROM (SELECT *, id IS NOT NULL AND (id IN (SELECT id FROM {target}) OR coalesce(seq > min(seq)
                                FILTER (fault IS NULL AND NOT missing AND NOT taken)
                                       OVER (PARTITION BY id), false)) AS known
                      FROM ({key_check_sql}))""",
        )
        value_cols = [column.name for column in spec.cells if column.name != ID]
        latest_exprs = ", ".join(
            f"last({name} ORDER BY seq) FILTER ({name} IS NOT NULL) AS {name}"
            for name in value_cols
        )
        merge_exprs = (
            _coalesce_with_default(
                c, "NULL" if c.name == CREATED_AT else f"new.{c.name}", f"old.{c.name}"
            )
            for c in spec.columns
        )
        self._store(
            spec,
            f"""SELECT {", ".join(merge_exprs)}
                FROM (SELECT id, {latest_exprs} FROM {self.judged[spec.name]} WHERE motivo IS NULL GROUP BY id) new
                LEFT JOIN {target} old ON old.id = new.id""",
        )

    def _resolves(self, spec: TableSpec) -> str:
        fk_checks = (
            f"l.{key.name} IN (SELECT id FROM {self.tables[key.parent]})"
            for key in spec.foreign_keys
        )
        return f"coalesce({' AND '.join(fk_checks)}, false)"

    def _judge(
        self,
        spec: TableSpec,
        validation_sql: str,
        numbered: str = "verdict = 'insertada'",
    ) -> None:
        self.judged[spec.name] = self._step(
            with_new_ids(validation_sql, self.tables[spec.name], numbered)
        )

    def _store(self, spec: TableSpec, rows_sql: str) -> None:
        changes_cte = self._step(f"SELECT * FROM ({rows_sql}) WHERE {self.confirmed}")
        unchanged_sql = f"SELECT * FROM {self.tables[spec.name]} WHERE id NOT IN (SELECT id FROM {changes_cte})"
        self.tables[spec.name] = self._step(
            f"{unchanged_sql} UNION ALL SELECT * FROM {changes_cte}"
        )

    def _step(self, select_sql: str) -> str:
        name = f"step{len(self._steps)}"
        self._steps.append(f"{name} AS MATERIALIZED ({select_sql})")
        return name


def with_new_ids(rows_sql: str, target: str, numbered: str) -> str:
    return f"""
        SELECT * REPLACE (CASE WHEN id IS NULL AND {numbered}
                               THEN coalesce(greatest((SELECT max(id) FROM {target}), max(id) OVER ()), 0)
                                    + count(*) FILTER (id IS NULL AND {numbered}) OVER (ORDER BY seq)
                               ELSE id END AS id)
        FROM ({rows_sql})"""


def _with_action(spec: TableSpec) -> Callable[[LoadSteps], str]:
    return lambda load: f"""
        SELECT *, CASE WHEN id NOT IN (SELECT id FROM {spec.name}) THEN 'insertada'
                       WHEN id IN (SELECT id FROM {load.judged[spec.name]} WHERE verdict = 'actualizada')
                       THEN 'actualizada' ELSE 'intacta' END AS accion
        FROM {load.tables[spec.name]}"""


def _with_new_flag(spec: TableSpec) -> Callable[[LoadSteps], str]:
    return (
        lambda load: f"SELECT *, id NOT IN (SELECT id FROM {spec.name}) AS nueva FROM {load.tables[spec.name]}"
    )


def _master_verdicts(load: LoadSteps) -> str:
    return _union_all(
        f"SELECT seq, '{table}' AS tabla, verdict AS accion, id, {load.confirmed} AS confirmado FROM {validated_cte}"
        for table, validated_cte in load.judged.items()
    )


def _master_counts(load: LoadSteps) -> str:
    return _union_all(
        f"""SELECT '{table}' AS tabla, (SELECT count(*) FROM {table}) AS filas_antes,
                   count(*) FILTER (verdict IN ('nueva', 'invalida')) AS candidatas,
                   count(*) FILTER (verdict = 'invalida') AS invalidas,
                   (SELECT count(*) FROM {load.tables[table]}) AS filas_despues, {load.confirmed} AS confirmado
            FROM {validated_cte}""" for table, validated_cte in load.judged.items()
    )


def _related_verdicts(load: LoadSteps) -> str:
    return _union_all(
        f"SELECT seq, '{table}' AS tabla, verdict AS accion, motivo, id FROM {validated_cte}"
        for table, validated_cte in load.judged.items()
    )


def _rejects(load: LoadSteps) -> str:
    def find_raw_column(table: str, *names: str) -> str:
        return next(
            (f"raw.{name}" for name in names if name in SCHEMA[table].names), "NULL"
        )

    return _union_all(
        f"""SELECT seq, '{table}' AS tabla, motivo, raw.id AS id, {find_raw_column(table, "vuelo_id")} AS vuelo_id,
                   {find_raw_column(table, "pnr", "codigo", "tag")} AS clave, raw.notas AS notas
            FROM {validated_cte} WHERE verdict = 'rechazada'"""
        for table, validated_cte in load.judged.items()
    )


def _changed_values(load: LoadSteps) -> str:
    return _union_all(
        f"""SELECT id AS ticket_id, '{name}' AS columna, old.pnr, old.{name}::VARCHAR AS antes,
                   new.{name}::VARCHAR AS despues
            FROM ticket_aereo old JOIN {load.tables[TICKET.name]} new USING (id)
            WHERE old.{name} IS DISTINCT FROM new.{name}"""
        for name in ("pasajero_id", "vuelo_id", "asiento", "estado_ticket")
    )


def _crosswalk(load: LoadSteps) -> str:
    return f"""
        SELECT seq, pnr, delivered_id AS id_entregado, id AS id_guardado,
               coalesce(delivered_id <> id, false) AS desplazado,
               (SELECT count(*) FROM entrada WHERE fuente IN ('pase_abordar', 'equipaje', 'embarque')
                AND {safe_int("ticket_aereo_id")} = delivered_id) AS lineas_hijas
        FROM {load.judged[TICKET.name]} WHERE verdict IN ('insertada', 'actualizada')"""


LOAD_MASTERS = LoadSteps().masters().query(_master_verdicts)
LOAD_MASTERS_ROLLBACK = (
    LoadSteps()
    .masters(sources={PASSENGER.name: "pasajero_manual"})
    .query(_master_counts)
)
LOAD_FLIGHTS = LoadSteps().masters([FLIGHT]).query(_with_new_flag(FLIGHT))
LOAD_TICKETS = LoadSteps().tickets().query(_with_action(TICKET))
LOAD_RELATED = LoadSteps().related().query(_related_verdicts)
LOAD_BOARDING_PASSES = (
    LoadSteps()
    .related([BOARDING_PASS])
    .query(lambda load: f"FROM {load.tables[BOARDING_PASS.name]}")
)
LOAD_BAGGAGE = LoadSteps().related([BAG]).query(_with_action(BAG))
LOAD_BOARDINGS = LoadSteps().related([BOARDING]).query(_with_action(BOARDING))
LOAD_AUDIT_LOG = LoadSteps().related([AUDIT_LOG]).query(_with_new_flag(AUDIT_LOG))
TICKET_MERGE_CHANGES = LoadSteps().tickets().query(_changed_values)
TICKET_ID_CROSSWALK = LoadSteps().tickets().query(_crosswalk)

# Merge tickets last so that their child rows are validated against existing tickets only.
QUARANTINED_LINES = (
    LoadSteps().related([BOARDING_PASS, BAG, BOARDING]).tickets().query(_rejects)
)

REFRESH_OCCUPANCY_AFTER_LOAD = f"""
SELECT vuelo_id, old.pasajeros_registrados AS tickets_antes, new.pasajeros_registrados AS tickets_despues,
       old.categoria_ocupacion AS categoria_antes, new.categoria_ocupacion AS categoria_despues
FROM ({FLIGHT_OCCUPANCY}) old
JOIN (WITH merged AS ({LOAD_TICKETS}) {FLIGHT_OCCUPANCY.replace("ticket_aereo", "merged")}) new USING (vuelo_id)
WHERE tickets_antes <> tickets_despues"""

_MANUAL_PASSENGERS = f"""
SELECT *, CASE WHEN second IS NOT NULL THEN second
               WHEN {normalize_key("documento")} IN (SELECT {normalize_key("documento")} FROM pasajero)
                    OR seq > min(seq) OVER (PARTITION BY second, {normalize_key("documento")}) THEN 'unico'
               ELSE 'insertada' END AS accion
FROM (
    SELECT *, coalesce(first, CASE WHEN id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY first, id)
                                   THEN 'repetida' END) AS second
    FROM (
        SELECT *, CASE WHEN blank THEN 'vacia' WHEN id IN (SELECT id FROM pasajero) THEN 'existente'
                       WHEN missing THEN 'nulo' WHEN mistyped THEN 'tipo' WHEN too_long THEN 'longitud' END AS first
        FROM {select_typed_rows(PASSENGER, "pasajero_manual")}))"""

LOAD_PASSENGERS_QUARANTINE = f"""
SELECT seq, accion, if(accion = 'insertada', id, NULL) AS id, if(accion = 'insertada', documento, NULL) AS documento,
       if(accion = 'insertada', coalesce(check_in, 0), NULL)::TINYINT AS check_in
FROM ({with_new_ids(_MANUAL_PASSENGERS, "pasajero", "accion = 'insertada'")})"""

BOARDING_DECISIONS = f"""
SELECT seq, ticket_aereo_id, vuelo_id, puerta_id,
       EXISTS (FROM ticket_aereo t WHERE t.id = r.ticket_aereo_id AND t.vuelo_id = r.vuelo_id)
       AND EXISTS (FROM puerta WHERE id = r.puerta_id) AS aceptada
FROM {select_typed_rows(BOARDING_REQUEST, "solicitud_embarque")} r"""

PROCESS_BOARDINGS = f"""
SELECT *, contador + (SELECT coalesce(max(id), 0) FROM embarque) AS embarque_id,
       contador + (SELECT coalesce(max(id), 0) FROM log_cambios) AS log_id,
       'Embarque procesado. Total: ' || contador AS detalles
FROM (SELECT *, if(aceptada, count(*) FILTER (aceptada) OVER (ORDER BY seq), NULL) AS contador
      FROM ({BOARDING_DECISIONS}))"""

AUDIT_LOG_AFTER_BOARDINGS = f"""
SELECT * FROM log_cambios UNION ALL
SELECT log_id, 'SISTEMA', 'embarque', ticket_aereo_id, 'INSERT', detalles, {NOW}
FROM ({PROCESS_BOARDINGS}) WHERE aceptada"""

REGISTER_FLIGHTS = f"""
WITH checked AS (
    SELECT r.*, n.capacidad_pasajeros,
           coalesce(NOT (missing OR mistyped OR too_long) AND n.id IS NOT NULL
                    AND r.aerolinea_id IN (SELECT id FROM aerolinea)
                    AND aeropuerto_origen_id IN (SELECT id FROM aeropuerto)
                    AND aeropuerto_destino_id IN (SELECT id FROM aeropuerto), false) AS valid
    FROM {select_typed_rows(FLIGHT_REQUEST, "solicitud_vuelo")} r LEFT JOIN aeronave n ON n.id = aeronave_id),
judged AS (
    SELECT *, EXISTS (FROM vuelo v WHERE {normalize_key("v.numero_vuelo")} = {normalize_key("r.numero_vuelo")}
           AND v.fecha = r.fecha)
              OR coalesce(seq > min(seq) FILTER (valid) OVER (PARTITION BY {normalize_key("numero_vuelo")}, fecha), false)
                  AS taken
    FROM checked r),
numbered AS (
    SELECT *, if(valid AND NOT taken, count(*) FILTER (valid AND NOT taken) OVER (ORDER BY seq), NULL) AS nth
    FROM judged)
SELECT seq, CASE WHEN taken THEN 'ERROR: Ya existe un vuelo con ese número en esa fecha'
                 WHEN valid THEN 'OK: Vuelo registrado exitosamente'
                 ELSE 'ERROR: No se pudo registrar el vuelo' END AS resultado,
       nth + (SELECT coalesce(max(id), 0) FROM vuelo) AS vuelo_id,
       if(nth > 0, capacidad_pasajeros, NULL) AS capacidad_pasajeros,
       nth + (SELECT coalesce(max(id), 0) FROM log_cambios) AS log_id,
       if(nth > 0, 'Vuelo creado: ' || numero_vuelo, NULL) AS detalles
FROM numbered"""

CHECK_CONSTRAINTS = _union_all(
    f"""SELECT '{spec.name}' AS tabla, '{column.name}' AS columna, {column.required} AS obligatoria, count(*) AS filas,
               count(*) FILTER (cell IS NULL) AS vacias, count(*) FILTER (unread AND NOT {column.is_text}) AS mal_tipo,
               count(*) FILTER (unread AND {column.is_text}) AS muy_largas
        FROM (SELECT {column.name} AS cell, cell IS NOT NULL AND ({parse_cell(column.name, column)}) IS NULL AS unread
              FROM {select_raw_rows(spec.only(column.name))})"""
    for spec in SCHEMA.values()
    for column in spec.cells
)

DELIVERY_FOREIGN_KEYS = _union_all(
    f"""SELECT '{spec.name}' AS tabla, '{key.name}' AS columna, count(*) FILTER (kind = 1) AS nulas,
               count(*) FILTER (kind = 2) AS guardadas, count(*) FILTER (kind = 3) AS entregadas,
               count(*) FILTER (kind = 4) AS desconocidas
        FROM (SELECT CASE WHEN parent IS NULL THEN 1 WHEN parent IN (SELECT id FROM {key.parent}) THEN 2
                          WHEN parent IN (SELECT {safe_int(ID)} FROM entrada WHERE fuente = '{key.parent}') THEN 3
                          ELSE 4 END AS kind
              FROM (SELECT {safe_int(key.name)} AS parent FROM entrada WHERE fuente = '{spec.name}'))"""
    for spec in SCHEMA.values()
    for key in spec.foreign_keys
)

DELIVERY_KEY_CONFLICTS = _union_all(
    f"""SELECT * FROM (
            SELECT seq, '{spec.name}' AS tabla, raw.{key.name} AS clave, l.id,
                   coalesce(holder.id, first_value(l.id) OVER w) AS titular_id,
                   if(holder.id IS NULL, first_value(seq) OVER w, NULL) AS titular_seq
            FROM {select_typed_rows(spec.only(ID, key.name))} l
            LEFT JOIN {STORED_TABLES[spec.name]} holder
              ON {normalize_key(f"holder.{key.name}")} = {normalize_key(f"raw.{key.name}")}
            WHERE raw.{key.name} IS NOT NULL
            WINDOW w AS (PARTITION BY {normalize_key(f"raw.{key.name}")} ORDER BY seq))
        WHERE seq IS DISTINCT FROM titular_seq AND coalesce(id <> titular_id, true)"""
    for spec in SCHEMA.values()
    for key in spec.columns
    if key.unique and spec is not TICKET
)

FIRST_TICKET_LINES = f"""
WITH line AS (
    SELECT *, row_number() OVER w = 1 AS kept,
           to_json([pasajero_id, vuelo_id, asiento, estado_ticket]) AS cells, first_value(cells) OVER w AS kept_cells
    FROM {select_raw_rows(TICKET)} WINDOW w AS (PARTITION BY pnr ORDER BY seq))
SELECT seq, pnr, pasajero_id, vuelo_id, asiento, estado_ticket, count(*) OVER (PARTITION BY pnr) - 1 AS descartadas,
       count(*) FILTER (cells <> kept_cells) OVER (PARTITION BY pnr) AS discrepantes
FROM line QUALIFY kept"""

COERCE_PASS_CELLS = f"""
SELECT * EXCLUDE (given), (given - list_count([id, ticket_aereo_id, validado::INT, year(emitido_en)]))::INT AS ilegibles
FROM (
    SELECT seq, {safe_int("raw.id")} AS id, {safe_int("raw.ticket_aereo_id")} AS ticket_aereo_id,
           {safe_bool("raw.validado")} AS validado, {safe_datetime("raw.emitido_en")} AS emitido_en,
           list_count([raw.id, raw.ticket_aereo_id, raw.validado, raw.emitido_en]) AS given
    FROM {select_raw_rows(BOARDING_PASS)} raw)"""

PASSENGER_LINES_WITHOUT_BLANKS = f"SELECT * FROM {select_raw_rows(PASSENGER)}"

DECLARED_BAG_CELLS = "SELECT seq, id, tag, ticket_aereo_id, vuelo_id, estado FROM entrada WHERE fuente = 'equipaje'"

NON_BLANK_AUDIT_LINES = f"SELECT seq, {', '.join(AUDIT_LOG.names)} FROM {select_typed_rows(AUDIT_LOG)} WHERE NOT blank"

TYPED_FLIGHT_LINES = f"""
SELECT * EXCLUDE (raw, blank, missing, mistyped, too_long),
       CASE WHEN missing THEN 'nulo' WHEN mistyped THEN 'tipo' WHEN too_long THEN 'longitud' END AS falta
FROM {select_typed_rows(FLIGHT)}"""

BAG_LINES_WITH_DEFAULTS = f"""
SELECT seq, id, tag, ticket_aereo_id, vuelo_id, if(raw.estado IS NULL, 'REGISTRADO', estado) AS estado,
       {NOW} AS creado_en
FROM {select_typed_rows(BAG)}"""

STAMPED_TICKET_LINES = f"""
SELECT seq, if(raw.fecha_emision IS NULL, {NOW}, fecha_emision) AS fecha_emision, {NOW} AS creado_en
FROM {select_typed_rows(TICKET)}"""

BOARDING_LINE_IDS = f"SELECT seq, id, vuelo_id, ticket_aereo_id, puerta_id FROM {select_typed_rows(BOARDING)}"

FLAG_SPELLINGS = f"""
SELECT validado, count(*) AS lineas, {safe_bool("validado")} AS leido
FROM entrada WHERE fuente = 'pase_abordar' GROUP BY validado"""

UNKNOWN_BOOKING_CODES = f"""
SELECT seq, pnr FROM {select_raw_rows(TICKET)}
WHERE pnr IS NOT NULL AND {normalize_key("pnr")} NOT IN (SELECT {normalize_key("pnr")} FROM ticket_aereo)"""

FLIGHT_LINES_WITHOUT_ORPHANS = f"""
SELECT seq, aerolinea_id, aeronave_id, aeropuerto_origen_id, aeropuerto_destino_id FROM {select_typed_rows(FLIGHT)}
WHERE coalesce(aerolinea_id, 0) IN (SELECT id FROM aerolinea UNION SELECT 0)
  AND coalesce(aeronave_id, 0) IN (SELECT id FROM aeronave UNION SELECT 0)
  AND coalesce(aeropuerto_origen_id, 0) IN (SELECT id FROM aeropuerto UNION SELECT 0)
  AND coalesce(aeropuerto_destino_id, 0) IN (SELECT id FROM aeropuerto UNION SELECT 0)"""

BAG_LINES_BY_PARENTS = f"""
SELECT seq, ticket_aereo_id, vuelo_id,
       coalesce(ticket_aereo_id IN (SELECT id FROM ticket_aereo)
              AND vuelo_id IN (SELECT id FROM vuelo), false) AS resuelta
FROM {select_typed_rows(BAG)}"""

NUMBERED_BOARDING_LINES = with_new_ids(
    f"SELECT seq, id FROM {select_typed_rows(BOARDING)}", "embarque", "true"
)

PASSENGERS_TO_INSERT = (
    LoadSteps()
    .masters([PASSENGER])
    .query(
        lambda load: f"SELECT {_new_row(PASSENGER)} FROM {load.judged[PASSENGER.name]} WHERE verdict = 'nueva'"
    )
)

BAGS_TO_WRITE = (
    f"SELECT * EXCLUDE (accion) FROM ({LOAD_BAGGAGE}) WHERE accion <> 'intacta'"
)

TICKETS_TO_WRITE = (
    f"SELECT * EXCLUDE (accion) FROM ({LOAD_TICKETS}) WHERE accion <> 'intacta'"
)


def _orphan_ctes(spec: TableSpec) -> str:
    """Build two CTEs: each row's first foreign key violation (``finding``), and the ids to retain."""
    required_keys = [key for key in spec.foreign_keys if not key.nullable]
    fk_checks = [
        *(("huerfana", key, key.parent) for key in required_keys),
        *(("arrastrada", key, f"kept_{key.parent}") for key in required_keys),
        *(
            ("desvinculada", key, f"kept_{key.parent}")
            for key in spec.foreign_keys
            if key.nullable
        ),
    ]
    violation_exprs = (
        f"""if({key.name} IS NOT NULL AND {key.name} NOT IN (SELECT id FROM {parent_table}),
               {{accion: '{action}', columna: '{key.name}', valor: {key.name}}}, NULL)"""
        for action, key, parent_table in fk_checks
    )
    return f"""
        found_{spec.name} AS MATERIALIZED (
            SELECT id, finding.* FROM (
                SELECT id, coalesce({", ".join([*violation_exprs, "NULL::STRUCT(accion TEXT, columna TEXT, valor INT8)"])})
                FROM {STORED_TABLES[spec.name]}) found(id, finding)),
        kept_{spec.name} AS (FROM found_{spec.name} WHERE coalesce(accion, 'desvinculada') = 'desvinculada')"""


QUARANTINE_ORPHANS = (
    f"WITH {', '.join(map(_orphan_ctes, SCHEMA.values()))} "
    + _union_all(
        f"SELECT '{table}' AS tabla, * FROM found_{table} WHERE accion IS NOT NULL"
        for table in SCHEMA
    )
)

REMOVE_DOUBLE_LOADS = f"""
WITH copy AS (
    SELECT id, min(id) OVER (PARTITION BY {", ".join(column.name for column in FLIGHT.cells[1:])}) AS kept
    FROM vuelo QUALIFY id > kept),
scan AS (
    SELECT e.id, kept, coalesce(kept, vuelo_id) AS flight,
           min(e.id) OVER (PARTITION BY flight, ticket_aereo_id, puerta_id, hora_embarque, estado) AS first
    FROM embarque e LEFT JOIN copy ON copy.id = vuelo_id)
SELECT 'vuelo' AS tabla, id, 'eliminada' AS accion, kept AS conservado_id, kept AS vuelo_id FROM copy UNION ALL
SELECT 'ticket_aereo', t.id, 'redirigida', NULL, kept FROM ticket_aereo t JOIN copy ON copy.id = vuelo_id UNION ALL
SELECT 'equipaje', b.id, 'redirigida', NULL, kept FROM equipaje b JOIN copy ON copy.id = vuelo_id UNION ALL
SELECT 'embarque', id, if(id > first, 'eliminada', 'redirigida'), nullif(first, id), flight
FROM scan WHERE id > first OR kept IS NOT NULL"""

ARCHIVE_PAST_FLIGHTS = f"""
WITH flight AS (SELECT id, if(fecha < DATE '{ARCHIVE_BEFORE}', strftime(fecha, '%Y-%m'), NULL) AS mes FROM vuelo),
ticket AS (SELECT t.id, vuelo_id, mes FROM ticket_aereo t LEFT JOIN flight f ON f.id = vuelo_id),
child AS (SELECT 'equipaje' AS tabla, * FROM equipaje UNION ALL BY NAME SELECT 'embarque' AS tabla, * FROM embarque)
SELECT tabla, coalesce(mes, 'activa') AS destino, count(*) AS filas, min(id) AS id_minimo, max(id) AS id_maximo,
       count(DISTINCT vuelo_id) AS vuelos
FROM (SELECT 'vuelo' AS tabla, id, id AS vuelo_id, mes FROM flight UNION ALL
      SELECT 'ticket_aereo', * FROM ticket UNION ALL
      SELECT tabla, c.id, c.vuelo_id, coalesce(f.mes, t.mes)
      FROM child c LEFT JOIN flight f ON f.id = c.vuelo_id LEFT JOIN ticket t ON t.id = c.ticket_aereo_id)
GROUP BY tabla, mes"""
