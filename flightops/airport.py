"""Schema of the airport database's twelve tables. Names and labels are in Spanish to match the source data."""

from __future__ import annotations

from flightops.schema import CREATED_AT, ID, NOW, ColumnSpec, Schema, TableSpec

# Column values that the jobs depend on. They are compared by exact match.
SYSTEM_OPERATOR = "SISTEMA"
BOARDING_OK = "OK"
BAG_LOST = "PERDIDO"
FLIGHT_CANCELLED = "CANCELADO"
TICKET_CANCELLED = "CANCELADO"

_ID = ColumnSpec(ID, "bigint")
_CREATED = ColumnSpec(CREATED_AT, "datetime", default=NOW)

AIRLINE = TableSpec(
    "aerolinea",
    (
        _ID,
        ColumnSpec("nombre", "varchar(80)"),
        ColumnSpec("codigo_iata", "char(3)", unique=True),
        _CREATED,
    ),
)

AIRPORT = TableSpec(
    "aeropuerto",
    (
        _ID,
        ColumnSpec("codigo_iata", "char(3)", unique=True),
        ColumnSpec("nombre", "varchar(150)"),
        ColumnSpec("ciudad", "varchar(100)"),
        ColumnSpec("pais", "varchar(100)"),
        _CREATED,
    ),
)

TERMINAL = TableSpec("terminal", (_ID, ColumnSpec("nombre", "varchar(50)"), _CREATED))

GATE = TableSpec(
    "puerta",
    (
        _ID,
        ColumnSpec("terminal_id", "bigint", parent="terminal"),
        ColumnSpec("identificador", "varchar(20)"),
        ColumnSpec("estado", "varchar(30)", default="LIBRE"),
        _CREATED,
    ),
)

AIRCRAFT = TableSpec(
    "aeronave",
    (
        _ID,
        ColumnSpec("ridaficial", "varchar(20)", unique=True),
        ColumnSpec("modelo", "varchar(80)"),
        ColumnSpec("capacidad_pasajeros", "int"),
        ColumnSpec("estado", "varchar(30)", default="OPERATIVA"),
        _CREATED,
        ColumnSpec("aerolinea_id", "bigint", parent="aerolinea"),
    ),
    header_aliases={"capacidad": "capacidad_pasajeros"},
)

FLIGHT = TableSpec(
    "vuelo",
    (
        _ID,
        ColumnSpec("numero_vuelo", "varchar(20)", index=("numero_vuelo", "fecha")),
        ColumnSpec("fecha", "date", index=("fecha",)),
        ColumnSpec("hora_salida_programada", "datetime"),
        ColumnSpec("llegada_programada", "datetime"),
        ColumnSpec("aeronave_id", "bigint", parent="aeronave"),
        ColumnSpec("aerolinea_id", "bigint", parent="aerolinea"),
        ColumnSpec("puerta_id", "bigint", parent="puerta", nullable=True),
        ColumnSpec("aeropuerto_origen_id", "bigint", parent="aeropuerto"),
        ColumnSpec("aeropuerto_destino_id", "bigint", parent="aeropuerto"),
        ColumnSpec("capacidad_pasajeros", "int"),
        ColumnSpec("tiempo_embarque", "datetime", nullable=True),
        ColumnSpec("resultado", "varchar(20)", nullable=True),
        ColumnSpec("observacion", "varchar(255)", nullable=True),
        _CREATED,
    ),
)

PASSENGER = TableSpec(
    "pasajero",
    (
        _ID,
        ColumnSpec("nombre", "varchar(80)"),
        ColumnSpec("apellido", "varchar(80)"),
        ColumnSpec("documento", "varchar(50)", unique=True),
        ColumnSpec("email", "varchar(100)", nullable=True),
        ColumnSpec("telefono", "varchar(30)", nullable=True),
        ColumnSpec("check_in", "tinyint(1)", default=0),
        _CREATED,
    ),
)

TICKET = TableSpec(
    "ticket_aereo",
    (
        _ID,
        ColumnSpec("pnr", "varchar(20)", unique=True),
        ColumnSpec("pasajero_id", "bigint", parent="pasajero"),
        ColumnSpec("vuelo_id", "bigint", parent="vuelo"),
        ColumnSpec("asiento", "varchar(20)", nullable=True),
        ColumnSpec("estado_ticket", "varchar(20)", default="EMITIDO"),
        ColumnSpec("fecha_emision", "datetime", default=NOW),
        _CREATED,
    ),
    # Header names used in the source ticket files.
    header_aliases={
        "PNR": "pnr",
        "PasajeroID": "pasajero_id",
        "VueloID": "vuelo_id",
        "Asiento": "asiento",
        "Estado": "estado_ticket",
        "FechaEmision": "fecha_emision",
    },
)

BOARDING_PASS = TableSpec(
    "pase_abordar",
    (
        _ID,
        ColumnSpec("ticket_aereo_id", "bigint", parent="ticket_aereo"),
        ColumnSpec("codigo", "varchar(255)", unique=True),
        ColumnSpec("emitido_en", "datetime", default=NOW),
        ColumnSpec("validado", "tinyint(1)", default=0, yes_no=True),
    ),
)

BAG = TableSpec(
    "equipaje",
    (
        _ID,
        ColumnSpec("tag", "varchar(20)", unique=True),
        ColumnSpec("ticket_aereo_id", "bigint", parent="ticket_aereo"),
        ColumnSpec("vuelo_id", "bigint", parent="vuelo"),
        ColumnSpec("estado", "varchar(30)", default="REGISTRADO"),
        _CREATED,
    ),
)

BOARDING = TableSpec(
    "embarque",
    (
        _ID,
        ColumnSpec("vuelo_id", "bigint", parent="vuelo"),
        ColumnSpec("ticket_aereo_id", "bigint", parent="ticket_aereo"),
        ColumnSpec("puerta_id", "bigint", parent="puerta"),
        ColumnSpec("hora_embarque", "datetime"),
        ColumnSpec("estado", "varchar(30)", default=BOARDING_OK),
        _CREATED,
    ),
)

AUDIT_LOG = TableSpec(
    "log_cambios",
    (
        _ID,
        ColumnSpec("quien", "varchar(100)"),
        ColumnSpec("que", "varchar(50)", index=("que",)),
        ColumnSpec("entidad_id", "bigint"),
        ColumnSpec("accion", "varchar(20)"),
        ColumnSpec("detalles", "text", nullable=True),
        ColumnSpec("ts", "datetime", default=NOW),
    ),
)

MASTER_TABLES = (AIRLINE, AIRPORT, TERMINAL, GATE, AIRCRAFT, FLIGHT, PASSENGER)
RELATED_TABLES = (BOARDING_PASS, BAG, BOARDING, AUDIT_LOG)

SCHEMA: Schema = {spec.name: spec for spec in (*MASTER_TABLES, TICKET, *RELATED_TABLES)}
