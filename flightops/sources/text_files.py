"""Shared helpers for the CSV and workbook readers: file ordering, line numbering and file defect reporting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

LINE_NUMBER = "_line"

# Reasons a file is unreadable, most severe first: failed decompression, invalid UTF-8, a quote not closed at the end
# of a field, a record with more fields than the header, or a header that is missing or does not match the source's.
TRUNCATED, BAD_ENCODING, BAD_QUOTES, SURPLUS_FIELDS, BAD_HEADER = DAMAGES = (
    "truncado",
    "codificacion",
    "comillas",
    "campos",
    "cabecera",
)


class FileDefect(NamedTuple):
    file: str
    reason: str


class UnreadableSourceError(ValueError):
    """Raised when source files exist but cannot be read without data loss or corruption."""


@dataclass(frozen=True)
class ReadResult:
    """A source's raw rows with ``_line`` (``text``) and row count (``size``). ``text`` is None if ``damage`` lists defects."""

    text: DataFrame | None = None
    size: int = 0
    damage: Sequence[FileDefect] = ()

    def whole(self) -> DataFrame | None:
        """Return the raw rows, or raise ``UnreadableSourceError`` listing the defective files."""
        if self.damage:
            raise UnreadableSourceError(
                ", ".join(f"{file}: {reason}" for file, reason in self.damage)
            )
        return self.text


def sort_by_severity(defects: Iterable[FileDefect]) -> list[FileDefect]:
    return sorted(
        defects, key=lambda defect: (DAMAGES.index(defect.reason), defect.file)
    )


def natural_sort_key(name: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", name))
    ]


def file_position() -> Column:
    """Return a struct that sorts rows in source file and line order. It must be selected directly from the scan."""
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
