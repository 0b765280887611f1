"""Row-by-row reference implementation of the load rules on dictionaries: slow, simple, and independent of the Spark jobs."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from copy import deepcopy
from datetime import datetime
from decimal import Decimal
from itertools import count

from flightops.airport import (
    AUDIT_LOG,
    BAG,
    BOARDING,
    BOARDING_PASS,
    FLIGHT,
    GATE,
    MASTER_TABLES,
    SCHEMA,
    TICKET,
)
from flightops.presets import CLOCK
from flightops.schema import NOW, ColumnSpec, TableSpec

INVALID = object()

_INTEGER_BITS = {"tinyint": 8, "int": 32, "bigint": 64}
_BOOLEAN_WORDS = dict.fromkeys(
    ["true", "t", "yes", "y", "si", "sí"], "1"
) | dict.fromkeys(["false", "f", "no", "n"], "0")
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def parse_id(raw_value: str | None) -> int | None:
    text = (raw_value or "").strip(_WHITE_SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return int(Decimal(text)) if -(2**63) - 1 < Decimal(text) < 2**63 else None


def read(raw_value: str | None, column: ColumnSpec) -> object:
    if not raw_value or column.is_identifier:
        return parse_id(raw_value)
    if column.is_text:
        return raw_value if len(raw_value) <= column.max_length else INVALID
    if column.base_type in _INTEGER_BITS:
        text = raw_value.strip(_WHITE_SPACE)
        limit = 2 ** (_INTEGER_BITS[column.base_type] - 1)
        text = _BOOLEAN_WORDS.get(text.lower(), text) if column.yes_no else text
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else INVALID
        )
    try:
        timestamp = datetime.fromisoformat(raw_value)
    except ValueError:
        return INVALID
    if timestamp.year < 1000 or raw_value not in (
        f"{timestamp:%Y-%m-%d}",
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
    ):
        return INVALID
    return (
        timestamp
        if column.base_type == "datetime"
        else timestamp.date() if len(raw_value) == 10 else INVALID
    )


def normalize_key(key: str) -> str:
    decomposed = unicodedata.normalize("NFD", key.casefold())
    return "".join(
        char for char in decomposed if "COMBINING" not in unicodedata.name(char, "")
    ).rstrip(" ")


class ReferenceLoader:
    """In-memory loader. For each table, ``tables`` maps ids to rows and ``verdicts`` maps each line's ``seq`` to its load status."""

    def __init__(self, stored: dict[str, list[dict]], landing_rows: list[dict]):
        self.tables = {
            name: {row["id"]: dict(row) for row in stored.get(name, [])}
            for name in SCHEMA
        }
        self.verdicts: dict[str, dict[int, str]] = {name: {} for name in SCHEMA}
        self._landed = sorted(landing_rows, key=lambda line: line["seq"])

    def load(self) -> bool:
        snapshot = deepcopy(self.tables)
        if self.invalid_master_lines():
            self.tables = snapshot
            return False
        self._merge_tickets()
        for spec in (BOARDING_PASS, BAG, BOARDING):
            self._upsert(spec)
        self._append_audit_entries()
        return True

    def invalid_master_lines(self) -> set[int]:
        for spec in MASTER_TABLES:
            self._insert_missing(spec)
        return {
            seq
            for spec in MASTER_TABLES
            for seq, status in self.verdicts[spec.name].items()
            if status == "invalida"
        }

    def _lines(self, spec: TableSpec) -> Iterator[tuple[dict, dict]]:
        for line in self._landed:
            if line["fuente"] == spec.name:
                yield line, {
                    column.name: read(line.get(column.name), column)
                    for column in spec.cells
                }

    def _new_ids(self, spec: TableSpec) -> Iterator[int]:
        incoming_ids = (
            []
            if spec is TICKET
            else [row["id"] for _, row in self._lines(spec) if row["id"] is not None]
        )
        return count(max([*self.tables[spec.name], *incoming_ids], default=0) + 1)

    def _unknown(self, spec: TableSpec, row: dict) -> dict:
        return {
            key.name: row[key.name]
            for key in spec.foreign_keys
            if row[key.name] not in self.tables[key.parent]
        }

    def _holders(self, spec: TableSpec) -> dict[str, int]:
        return {
            normalize_key(row[spec.unique_key.name]): row["id"]
            for row in self.tables[spec.name].values()
            if spec.unique_key
        }

    def _insert(self, spec: TableSpec, row: dict, new_ids: Iterator[int]) -> int:
        defaults = {
            column.name: CLOCK if column.default == NOW else column.default
            for column in spec.columns
        }
        row_id = next(new_ids) if row["id"] is None else row["id"]
        self.tables[spec.name][row_id] = (
            defaults | {k: v for k, v in row.items() if v is not None} | {"id": row_id}
        )
        return row_id

    def _insert_missing(self, spec: TableSpec) -> None:
        id_by_key = self._holders(spec)
        new_ids = self._new_ids(spec)
        for line, row in self._lines(spec):
            unmatched_fks = {
                name: value
                for name, value in self._unknown(spec, row).items()
                if value is not None
            }
            key = (
                normalize_key(line[spec.unique_key.name])
                if spec.unique_key and line.get(spec.unique_key.name)
                else None
            )
            if (
                spec is GATE
                and unmatched_fks
                or spec is FLIGHT
                and any(
                    unmatched_fks[name] for name in unmatched_fks.keys() - {"puerta_id"}
                )
            ):
                status = "rechazada"
            elif _is_blank(row) or row["id"] in self.tables[spec.name]:
                status = "saltada"
            else:
                is_invalid = (
                    unmatched_fks
                    or INVALID in row.values()
                    or _is_missing_required_value(spec, row)
                    or key in id_by_key
                )
                status = "invalida" if is_invalid else "insertada"
                row_id = self._insert(spec, row, new_ids)
                if key is not None:
                    id_by_key[key] = row_id
            self.verdicts[spec.name][line["seq"]] = status

    def _merge_tickets(self) -> None:
        id_by_key = self._holders(TICKET)
        new_ids = self._new_ids(TICKET)
        seen_pnrs = set()
        merged_keys = set()
        for line, row in self._lines(TICKET):
            pnr = line.get("pnr") or ""
            required_values = [
                row["pnr"],
                row["estado_ticket"],
                *([] if normalize_key(pnr) in id_by_key else [row["fecha_emision"]]),
            ]
            is_invalid = None in required_values or INVALID in [
                *required_values,
                row["asiento"],
            ]
            if pnr in seen_pnrs:
                status = "saltada"
            elif (
                self._unknown(TICKET, row)
                or is_invalid
                or normalize_key(pnr) in merged_keys
            ):
                status = "rechazada"
            elif normalize_key(pnr) in id_by_key:
                status = "actualizada"
                for name in ("pasajero_id", "vuelo_id", "asiento", "estado_ticket"):
                    self.tables[TICKET.name][id_by_key[normalize_key(pnr)]][name] = row[
                        name
                    ]
            else:
                status = "insertada"
                self._insert(TICKET, {**row, "id": None}, new_ids)
            seen_pnrs.add(pnr)
            if status in ("insertada", "actualizada"):
                merged_keys.add(normalize_key(pnr))
            self.verdicts[TICKET.name][line["seq"]] = status

    def _upsert(self, spec: TableSpec) -> None:
        table = self.tables[spec.name]
        id_by_key = self._holders(spec)
        new_ids = self._new_ids(spec)
        for line, row in self._lines(spec):
            key = (
                normalize_key(line[spec.unique_key.name])
                if spec.unique_key and line.get(spec.unique_key.name)
                else None
            )
            row_id = row["id"]
            if (
                self._unknown(spec, row)
                or INVALID in row.values()
                or (key in id_by_key and id_by_key[key] != row_id)
            ):
                status = "rechazada"
            elif row_id in table:
                status = "actualizada"
                table[row_id].update(
                    {name: value for name, value in row.items() if value is not None}
                )
            elif _is_missing_required_value(spec, row):
                status = "rechazada"
            else:
                status = "insertada"
                row_id = self._insert(spec, row, new_ids)
            if key is not None and status != "rechazada":
                id_by_key[key] = row_id
            self.verdicts[spec.name][line["seq"]] = status

    def _append_audit_entries(self) -> None:
        new_ids = self._new_ids(AUDIT_LOG)
        for line, row in self._lines(AUDIT_LOG):
            if _is_blank(row) or row["id"] in self.tables[AUDIT_LOG.name]:
                status = "saltada"
            elif INVALID in row.values() or _is_missing_required_value(AUDIT_LOG, row):
                status = "rechazada"
            else:
                status = "insertada"
                self._insert(AUDIT_LOG, row, new_ids)
            self.verdicts[AUDIT_LOG.name][line["seq"]] = status


def _is_blank(row: dict) -> bool:
    return all(value is None for value in row.values())


def _is_missing_required_value(spec: TableSpec, row: dict) -> bool:
    return any(row[column.name] is None for column in spec.cells if column.required)
