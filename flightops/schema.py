"""Table specifications: the types, defaults and key constraints that Parquet cannot store or enforce.

Cleansing, validation, merging and the data dictionary are all driven by these specifications.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

ID = "id"
CREATED_AT = "creado_en"
NOW = "CURRENT_TIMESTAMP"

_MAX_TEXT_LENGTH = 65535
_SPARK_TYPES = {
    "char": "string",
    "varchar": "string",
    "text": "string",
    "datetime": "timestamp_ntz",
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition.

    ``name`` must be a plain lowercase SQL identifier, and ``declared`` is its SQL type, such as ``varchar(80)``.
    ``parent`` names the table whose ``id`` a foreign key references. ``index`` lists the columns of a non-unique index
    with this as its leading column. ``yes_no`` allows yes/no words as input values for a flag.
    """

    name: str
    declared: str
    nullable: bool = False
    default: str | int | None = None
    unique: bool = False
    parent: str | None = None
    index: tuple[str, ...] = ()
    yes_no: bool = False
    comment: str | None = None

    @property
    def base_type(self) -> str:
        return self.declared.partition("(")[0]

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES.get(self.base_type, self.base_type)

    @property
    def is_text(self) -> bool:
        return self.spark_type == "string"

    @property
    def is_identifier(self) -> bool:
        """Whether the column is a primary or foreign key."""
        return self.name == ID or self.parent is not None

    @property
    def max_length(self) -> int | None:
        """The maximum string length in code points, or None for non-text columns."""
        if not self.is_text:
            return None
        return int(self.declared.partition("(")[2].rstrip(")") or _MAX_TEXT_LENGTH)

    @property
    def max_bytes(self) -> int:
        """The maximum size of a value: four bytes per code point for text, otherwise eight bytes."""
        return 4 * self.max_length if self.is_text else 8

    @property
    def required(self) -> bool:
        """Whether an insert must supply a value: the column is not generated, not nullable and has no default."""
        return self.name != ID and not self.nullable and self.default is None


@dataclass(frozen=True)
class IndexSpec:
    """A key or index definition."""

    name: str
    columns: tuple[str, ...]
    unique: bool


@dataclass(frozen=True)
class TableSpec:
    """A table definition with a generated ``id``, at most one other unique column, and source file header aliases."""

    name: str
    columns: tuple[ColumnSpec, ...]
    header_aliases: Mapping[str, str] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if sum(column.unique for column in self.columns) > 1:
            raise ValueError(
                f"{self.name}: only one unique column besides {ID} is supported"
            )

    def __getitem__(self, name: str) -> ColumnSpec:
        return {column.name: column for column in self.columns}[name]

    def only(self, *names: str, **header_aliases: str) -> TableSpec:
        """Return a spec with only the given columns, adding any extra header aliases."""
        return TableSpec(
            self.name,
            tuple(self[name] for name in names),
            {**self.header_aliases, **header_aliases},
        )

    def altered(
        self,
        add: Iterable[ColumnSpec] = (),
        drop: Iterable[str] = (),
        rename: Mapping[str, str] | None = None,
    ) -> TableSpec:
        """Return a spec with columns appended, dropped or renamed, updating indexes and header aliases to match."""
        name_map = {
            name: (rename or {}).get(name, name)
            for name in set(self.names).difference(drop)
        }
        retained_columns = (
            replace(
                column,
                name=name_map[column.name],
                index=tuple(
                    name_map[name] for name in column.index if name in name_map
                ),
            )
            for column in self.columns
            if column.name in name_map
        )
        aliases = {
            header: name_map[name]
            for header, name in self.header_aliases.items()
            if name in name_map
        }
        return TableSpec(self.name, (*retained_columns, *add), aliases)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column.name} {column.spark_type}" for column in self.columns
        )

    @property
    def cells(self) -> list[ColumnSpec]:
        """The columns a source may populate. The creation timestamp is excluded because the load always sets it."""
        return [column for column in self.columns if column.name != CREATED_AT]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def unique_key(self) -> ColumnSpec | None:
        return next((column for column in self.columns if column.unique), None)

    @property
    def indexes(self) -> list[IndexSpec]:
        index_specs = []
        for column in self.columns:
            if column.name == ID:
                index_specs.append(IndexSpec("PRIMARY", (ID,), unique=True))
            elif column.unique:
                index_specs.append(
                    IndexSpec(
                        f"uq_{self.name}_{column.name}", (column.name,), unique=True
                    )
                )
            elif column.index or column.parent:
                index_specs.append(
                    IndexSpec(
                        f"ix_{self.name}_{column.name}",
                        column.index or (column.name,),
                        unique=False,
                    )
                )
        return index_specs


Schema = Mapping[str, TableSpec]


def schema_to_json(schema: Schema) -> str:
    return json.dumps([asdict(spec) for spec in schema.values()], indent=1)


def schema_from_json(schema_json: str | bytes) -> Schema:
    def parse_column(definition: dict) -> ColumnSpec:
        return ColumnSpec(**{**definition, "index": tuple(definition["index"])})

    return {
        table["name"]: TableSpec(
            table["name"],
            tuple(map(parse_column, table["columns"])),
            table["header_aliases"],
        )
        for table in json.loads(schema_json)
    }
