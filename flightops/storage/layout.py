"""A table's physical file layout, and how to read it as a single DataFrame."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnull
from pyspark.sql.types import StructType

from flightops.operators.groups import top_per_group, union_all
from flightops.sources.literals import create_empty_df

# Column holding the version that wrote a patch row.
VERSION = "_version"
# Each write to a partitioned table goes to an ``escritura=<name>`` directory, so Spark reads all writes in one scan.
WRITE = "escritura"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and the Parquet files or directories that store its data.

    The ``partitioned_by`` columns are encoded in directory names. ``patches`` hold rows not yet merged into the base
    files in ``paths``: for each ``key``, the latest patch takes precedence.
    """

    ddl: str
    paths: Sequence[str] = ()
    partitioned_by: Sequence[str] = ()
    key: Sequence[str] = ()
    patches: Sequence[str] = ()

    def __post_init__(self) -> None:
        # Normalize to tuples so that layouts still compare equal after a JSON round trip.
        for name in ("paths", "partitioned_by", "key", "patches"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @classmethod
    def like(cls, df: DataFrame, paths: Sequence[str] = ()) -> TableLayout:
        """Create a layout with the schema of ``df``."""
        return cls(", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes), paths)

    @property
    def patch_layout(self) -> TableLayout:
        """The layout of the patch files as a standalone table."""
        return TableLayout(f"{self.ddl}, {VERSION} bigint", self.patches)

    def with_paths(self, transform: Callable[[str], str]) -> TableLayout:
        """Return a copy with ``transform`` applied to every base and patch path."""
        return replace(
            self, paths=map(transform, self.paths), patches=map(transform, self.patches)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows, with patches applied."""
        base_df = self.scan(spark) if self.paths else create_empty_df(spark, self.ddl)
        if not self.patches:
            return base_df
        # Unlike an anti join, an outer join lets a batch's key filter be pushed down to the scan.
        patch_keys_df = self.patch_layout.scan(spark).select(*self.key, VERSION)
        unpatched_df = base_df.join(patch_keys_df, list(self.key), "left").filter(
            isnull(VERSION)
        )
        return unpatched_df.select(*base_df.columns).unionByName(
            self.latest_patches(spark)
        )

    def latest_patches(self, spark: SparkSession) -> DataFrame:
        """Return the latest patch row for each key."""
        latest_df = top_per_group(
            self.patch_layout.scan(spark), self.key, [desc(VERSION)], 1, "_rank"
        )
        return latest_df.drop(VERSION, "_rank")

    def scan(self, spark: SparkSession, *metadata_fields: str) -> DataFrame:
        """Scan ``paths``, which must not be empty, adding the given file ``_metadata`` fields as columns."""
        schema = StructType.fromDDL(self.ddl)
        columns = [
            *(f"`{name}`" for name in schema.names),
            *(f"_metadata.{name}" for name in metadata_fields),
        ]
        paths_by_base = defaultdict(list)
        for path in self.paths:
            paths_by_base[self._base_of(path)].append(path)
        return union_all(
            spark.read.load(
                paths, "parquet", self.ddl, **({"basePath": base} if base else {})
            ).selectExpr(*columns)
            for base, paths in paths_by_base.items()
        )

    def _base_of(self, path: str) -> str | None:
        """Return the ``basePath`` for partition discovery, or None if the table is not partitioned."""
        return (
            re.sub(f"/({WRITE}|{self.partitioned_by[0]})=.*", "", path)
            if self.partitioned_by
            else None
        )
