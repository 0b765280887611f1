"""Strategies for merging a source batch into a target table.

Each strategy behaves as if source rows were applied one by one in ``seq`` order. It is implemented with joins and
per-group minima, so the result does not depend on partitioning and no hot key is processed by a single task. Nothing
is written to the target here: a ``MergePlan`` describes the pending changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from flightops.functions.measures import all_of, any_of
from flightops.functions.text import match_key
from flightops.operators.batch import Batch, BloomFilter, fits_broadcast
from flightops.operators.conform import (
    MATCH_KEY,
    SEQ,
    RAW_KEY,
    prepare_insert_rows,
    cast_to_schema,
    is_blank,
    has_cast_error,
    named,
    rename_headers,
    first_constraint_violation,
)
from flightops.operators.foreign_keys import (
    OrphanRule,
    is_dangling_key,
    look_up_parents,
    has_valid_parents,
)
from flightops.operators.groups import union_all, with_group_minimum
from flightops.operators.ordered import assign_ids
from flightops.schema import ID, TableSpec
from flightops.storage.scratch import checkpoint

ACTION = "_action"
REASON = "_reason"
IS_STORED = "_stored"
PATCH = "_patch"
SOURCE_ID = "_delivered_id"
_FIRST_SEQ = "_first_seq"
_SEQ_AND_REASON_BYTES = 32

INSERTED, UPDATED, SKIPPED, REJECTED = ACTIONS = (
    "insertada",
    "actualizada",
    "saltada",
    "rechazada",
)
BLANK, ALREADY_STORED, REPEATED = SKIP_REASONS = "vacia", "existente", "repetida"
ORPHAN = "huerfana"
BAD_PARENT = "referencia"
BAD_VALUE = "valor"
KEY_TAKEN = "unico"


class SourceBatch(Batch):
    """One table's source data: ``lines`` holds the raw records and ``rows`` holds them cast to the declared types."""

    def __init__(self, raw_df: DataFrame, spec: TableSpec, size: int | None = None):
        super().__init__(cast_to_schema(raw_df, spec), size)
        self.lines = raw_df
        self.spec = spec


@dataclass(frozen=True)
class PatchSpec:
    """The target ``columns`` that a merge may update. With ``sparse``, a null source value keeps the existing value."""

    columns: Sequence[str] = ()
    sparse: bool = False


class MergePlan:
    """The changes that merging a source batch would make to the target table, ``stored``.

    ``judged`` has one row per source row: ``seq``, the typed columns, ``_action``, ``_reason`` if the row was skipped
    or rejected, and ``_stored``, which is null unless it matches a target row. Classification uses only the target's
    keys, so its other columns are read only when the changes are applied.
    """

    def __init__(
        self,
        delivered: SourceBatch,
        stored: DataFrame,
        classified_df: DataFrame,
        clock: datetime,
        patch_spec: PatchSpec = PatchSpec(),
        numbered: Column | None = None,
    ):
        self.delivered = delivered
        self.judged = checkpoint(classified_df)
        self._stored = stored
        self._clock = clock
        self._patching = patch_spec
        self._numbered = _is_eligible() if numbered is None else numbered

    @cached_property
    def _tally(self) -> list[Row]:
        """Row counts, missing id counts and maximum ids per outcome, plus the target's maximum id, in one pass."""
        outcomes_df = self.judged.select(
            ACTION, REASON, ID, (isnull(ID) & self._numbered).alias("unnumbered")
        )
        aggregates = (
            F.count("*").alias("lines"),
            count_if("unnumbered").alias("unnumbered"),
            F.max(ID).alias(ID),
        )
        return (
            union_all([outcomes_df, self._stored.select(ID)])
            .groupBy(ACTION, REASON)
            .agg(*aggregates)
            .collect()
        )

    @property
    def _new_ids(self) -> range:
        first_id = 1 + max(
            (row[ID] for row in self._tally if row[ID] is not None), default=0
        )
        return range(first_id, first_id + sum(row.unnumbered for row in self._tally))

    def count(self, action: str, reason: str | None = None) -> int:
        """Return the number of source rows with this action, optionally filtered by reason."""
        return sum(
            row.lines
            for row in self._tally
            if row[ACTION] == action and reason in (None, row[REASON])
        )

    def counts(self) -> dict[str, int]:
        """Return the number of source rows per action."""
        return {action: self.count(action) for action in ACTIONS}

    @cached_property
    def outcomes(self) -> DataFrame:
        """The classified rows with their final ``id``. Generated ids start after the maximum source or target id."""
        return assign_ids(
            self.judged,
            SEQ,
            self._new_ids.start - 1,
            self._numbered,
            len(self._new_ids),
        )

    @property
    def claimed_ids(self) -> DataFrame:
        """The final ids of the rows that qualify for one, computed without assigning them to individual rows."""
        source_ids_df = self.judged.filter(self._numbered & isnotnull(ID)).select(ID)
        return source_ids_df.union(
            source_ids_df.sparkSession.range(self._new_ids.start, self._new_ids.stop)
        )

    @property
    def accepted(self) -> DataFrame:
        """The outcomes that insert or update a row."""
        return self.outcomes.filter(_is_eligible())

    @property
    def new_rows(self) -> DataFrame:
        """The rows to insert, as they would be stored."""
        spec = self.delivered.spec
        value_cols = [column.name for column in spec.cells if column.name != ID]
        return prepare_insert_rows(
            self._per_id(self.accepted.filter(isnull(IS_STORED)), value_cols),
            spec,
            self._clock,
        )

    @property
    def updated_ids(self) -> DataFrame:
        """The target ids to update, broadcast when small enough to avoid shuffling the target table."""
        ids_df = self._updates().select(ID)
        return (
            broadcast(ids_df)
            if fits_broadcast(ids_df.sparkSession, self.count(UPDATED))
            else ids_df.distinct()
        )

    @property
    def replaced(self) -> DataFrame:
        """The target rows to update, each with its source values in the ``_patch`` struct."""
        return self._stored.join(self._patches(), ID)

    def patched(self, stored: DataFrame) -> DataFrame:
        """Apply the updates to ``stored``, which may be the whole target table or a subset.

        If the patches are too large to broadcast, the rows are scanned twice, and few unchanged ones are shuffled.
        """

        def apply_patches(df: DataFrame) -> DataFrame:
            return self._applied(df.join(self._patches(), ID, "left"))

        return (
            apply_patches(stored)
            if self._has_few_patches
            else self._sieve.changing(stored, ID, apply_patches)
        )

    def maybe_updated(self, stored: DataFrame) -> DataFrame:
        """Prefilter target rows with a Bloom filter for a join to ``updated_ids``, unless the ids can be broadcast."""
        return (
            stored
            if fits_broadcast(stored.sparkSession, self.count(UPDATED))
            else self._sieve.passed(stored, ID)
        )

    @property
    def changes(self) -> DataFrame:
        """The inserted and updated rows, as they would be stored."""
        return (
            self.new_rows.unionByName(self._applied(self.replaced))
            if self.count(UPDATED)
            else self.new_rows
        )

    @property
    def rejects(self) -> DataFrame:
        """The rejected source rows with their raw values, and the reason in ``motivo``."""
        raw_df = rename_headers(
            self.delivered.lines, self.delivered.spec.header_aliases
        ).drop("motivo")
        reasons_df = self.judged.filter(col(ACTION) == REJECTED).select(
            SEQ, col(REASON).alias("motivo")
        )
        if fits_broadcast(
            raw_df.sparkSession, self.count(REJECTED), _SEQ_AND_REASON_BYTES
        ):
            reasons_df = broadcast(reasons_df)
        return raw_df.join(reasons_df, SEQ).select(
            *map(named, raw_df.columns), "motivo"
        )

    def _updates(self) -> DataFrame:
        return self.judged.filter(_is_eligible() & isnotnull(IS_STORED))

    def _per_id(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Return one row per id. Ids repeat only in sparse merges, where each column takes its last non-null value."""
        if not self._patching.sparse:
            return df.select(ID, *value_cols)
        latest_values = (
            max_by(name, when(isnotnull(name), col(SEQ))).alias(name)
            for name in value_cols
        )
        return df.groupBy(ID).agg(*latest_values)

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self._updates().select(ID), self.count(UPDATED))

    @property
    def _has_few_patches(self) -> bool:
        max_row_bytes = sum(
            self.delivered.spec[name].max_bytes
            for name in (ID, *self._patching.columns)
        )
        return fits_broadcast(
            self.judged.sparkSession, self.count(UPDATED), max_row_bytes
        )

    def _patches(self) -> DataFrame:
        patch_cols = self._patching.columns
        patches_df = self._per_id(self._updates(), patch_cols).select(
            ID, struct(*patch_cols).alias(PATCH)
        )
        return broadcast(patches_df) if self._has_few_patches else patches_df

    def _applied(self, df: DataFrame) -> DataFrame:
        def get_patched_value(name: str) -> Column:
            new_value = col(PATCH)[name]
            return when(
                isnotnull(new_value if self._patching.sparse else col(PATCH)), new_value
            ).otherwise(col(name))

        return df.withColumns(
            {name: get_patched_value(name) for name in self._patching.columns}
        ).drop(PATCH)


def insert_if_missing(
    tables: Mapping[str, DataFrame],
    delivered: SourceBatch,
    clock: datetime,
    orphan_rule: OrphanRule,
) -> MergePlan:
    """Insert source rows with new ids and leave existing rows unchanged. Intended for all-or-nothing loads.

    Orphans are excluded, and blank rows and existing ids are skipped. For a duplicate id, the first row is the insert
    candidate, valid or not. Every candidate gets an id, and is rejected if it violates any declared constraint.
    """
    spec = delivered.spec
    stored = tables[delivered.spec.name]
    df = _with_stored_flag(
        delivered, look_up_parents(delivered, spec.foreign_keys, tables), stored
    )
    df = _mark_excluded(df, when(orphan_rule.applies(), ORPHAN), _skip_reason(spec))
    df = _mark_key_conflicts(delivered, _mark_duplicate_ids(delivered, df), stored)
    df = _mark_excluded(
        df, first_constraint_violation(spec), _dangling_key_reason(spec)
    )
    return MergePlan(
        delivered, stored, _with_action(df), clock, numbered=_is_insert_candidate()
    )


def _is_insert_candidate() -> Column:
    """Return whether an outcome of ``insert_if_missing`` represents a new row, valid or not."""
    return _is_eligible() | ~col(REASON).isin(ORPHAN, *SKIP_REASONS)


def insert_or_quarantine(
    tables: Mapping[str, DataFrame], delivered: SourceBatch, clock: datetime
) -> MergePlan:
    """Insert valid source rows with new ids, and reject invalid rows with the first constraint they violate.

    An invalid row reserves neither its id nor its unique key, so a later corrected row is accepted. A second valid
    row with the same id is rejected rather than skipped, since it may be a different record with a mistyped id.
    """
    spec = delivered.spec
    stored = tables[delivered.spec.name]
    df = _with_stored_flag(
        delivered, look_up_parents(delivered, spec.foreign_keys, tables), stored
    )
    df = _mark_excluded(
        df,
        _skip_reason(spec),
        first_constraint_violation(spec),
        _dangling_key_reason(spec),
    )
    df = _mark_key_conflicts(delivered, _mark_duplicate_ids(delivered, df), stored)
    return MergePlan(
        delivered, stored, _with_action(df, harmless=(BLANK, ALREADY_STORED)), clock
    )


def append_first_valid(
    tables: Mapping[str, DataFrame], delivered: SourceBatch, clock: datetime
) -> MergePlan:
    """Append the first valid row per new id to a log table without unique or foreign keys. Skip later duplicates."""
    spec = delivered.spec
    stored = tables[delivered.spec.name]
    if spec.unique_key or spec.foreign_keys:
        raise ValueError(f"{spec.name} has keys to check; use insert_or_quarantine")
    is_valid = first_constraint_violation(spec).isNull()
    df = _with_stored_flag(
        delivered, _with_first_seq_per_id(delivered, delivered.rows, is_valid), stored
    )
    df = _mark_excluded(
        df,
        _skip_reason(spec),
        when(_is_duplicate(), REPEATED),
        when(~is_valid, BAD_VALUE),
    )
    return MergePlan(delivered, stored, _with_action(df), clock)


def upsert_patch(
    tables: Mapping[str, DataFrame], delivered: SourceBatch, clock: datetime
) -> MergePlan:
    """Upsert by id, updating existing rows with non-null source values only.

    Every foreign key must resolve. A unique key stays reserved for its first owner, even after that row is updated
    to a different key, so a key is never reused within one load.
    """
    spec = delivered.spec
    stored = tables[delivered.spec.name]
    required_cols = [
        column for column in spec.cells if column.required and not column.parent
    ]
    if spec.unique_key and any(not column.unique for column in required_cols):
        raise ValueError(
            f"{spec.name}: with a unique key, no other value may be required"
        )
    value_cols = [column.name for column in spec.cells if column.name != ID]

    df = _mark_excluded(
        look_up_parents(delivered, spec.foreign_keys, tables),
        when(~has_valid_parents(spec.foreign_keys), BAD_PARENT),
        when(has_cast_error(spec.cells), BAD_VALUE),
    )
    df = _mark_key_conflicts(delivered, df, stored)
    can_insert = _is_eligible() & all_of(
        isnotnull(column.name) for column in required_cols
    )
    df = _with_stored_flag(
        delivered, _with_first_seq_per_id(delivered, df, can_insert), stored
    )
    exists = isnotnull(IS_STORED) | _is_duplicate()
    df = _with_action(
        _mark_excluded(df, when(~exists & ~can_insert, BAD_VALUE)), updates=exists
    )
    return MergePlan(delivered, stored, df, clock, PatchSpec(value_cols, sparse=True))


def merge_by_natural_key(
    tables: Mapping[str, DataFrame],
    delivered: SourceBatch,
    clock: datetime,
    overwrite_cols: Sequence[str],
) -> MergePlan:
    """Upsert by the unique column, updating ``overwrite_cols`` in matched rows even when the source value is null.

    Source rows are deduplicated on the raw key before validation, so an invalid first row masks a valid second one.
    Defaults are not applied to missing values. Source ids are ignored: new rows are numbered after the existing
    ones, and the outcomes keep the source id in ``_delivered_id``.
    """
    spec = delivered.spec
    stored = tables[delivered.spec.name]
    key_col = spec.unique_key.name
    source_cols = [column.name for column in spec.cells]

    def has_valid_values(*names: str) -> Column:
        return all_of(
            ~has_cast_error([spec[name]]) if spec[name].nullable else isnotnull(name)
            for name in names
        )

    df = with_group_minimum(
        delivered.rows, delivered.groups(RAW_KEY), SEQ, **{_FIRST_SEQ: col(SEQ)}
    )
    df = _mark_excluded(df, when(_is_duplicate(), REPEATED)).drop(_FIRST_SEQ, RAW_KEY)
    df = _mark_excluded(
        look_up_parents(delivered, spec.foreign_keys, tables, df),
        when(~has_valid_parents(spec.foreign_keys), BAD_PARENT),
        when(~has_valid_values(key_col, *overwrite_cols), BAD_VALUE),
    )
    # Find each key's first row for both the update and insert cases, so that the large join comes last and runs once.
    can_insert = has_valid_values(*(name for name in source_cols if name != ID))
    df = with_group_minimum(
        df,
        delivered.groups(MATCH_KEY),
        SEQ,
        among=_is_eligible(),
        _first_update=col(SEQ),
        _first_insert=when(can_insert, col(SEQ)),
    )
    target_keys_df = stored.select(
        match_key(col(key_col)).alias(MATCH_KEY), col(ID).alias(IS_STORED)
    )
    is_matched = isnotnull(IS_STORED)
    first_valid_seq = when(is_matched, col("_first_update")).otherwise(
        col("_first_insert")
    )
    df = _mark_excluded(
        delivered.look_up(df, target_keys_df, MATCH_KEY),
        when(~is_matched & ~can_insert, BAD_VALUE),
        when(col(SEQ) > first_valid_seq, KEY_TAKEN),
    )
    df = _with_action(
        df.withColumns({SOURCE_ID: col(ID), ID: col(IS_STORED)}), updates=is_matched
    )
    return MergePlan(delivered, stored, df, clock, PatchSpec(overwrite_cols))


def with_key_owner(
    delivered: SourceBatch, df: DataFrame, stored: DataFrame, eligible: Column
) -> DataFrame:
    """Add ``_holder``, a struct with the ``seq`` and ``id`` of the row that owns each source row's unique key.

    The owner is the target row with a matching key, whose ``seq`` is null, or else the first eligible source row.
    """
    join_key = match_key(col(delivered.spec.unique_key.name)).alias(MATCH_KEY)
    owners_df = stored.select(
        join_key,
        struct(lit(None).cast("bigint").alias(SEQ), ID).alias("_stored_holder"),
    )
    is_candidate = isnotnull(MATCH_KEY) & eligible
    df = with_group_minimum(
        df,
        delivered.groups(MATCH_KEY),
        SEQ,
        among=is_candidate,
        _holder=struct(SEQ, ID),
    )
    df = delivered.look_up(df, owners_df, MATCH_KEY)
    return df.withColumn("_holder", coalesce("_stored_holder", "_holder")).drop(
        "_stored_holder"
    )


def has_key_conflict() -> Column:
    """Return whether a source row's unique key is owned by a different record. Requires ``with_key_owner``."""
    has_same_seq = col("_holder.seq").eqNullSafe(col(SEQ))
    has_same_id = coalesce(col("_holder.id") == col(ID), lit(False))
    return isnotnull(MATCH_KEY) & ~has_same_seq & ~has_same_id


def _is_eligible() -> Column:
    return isnull(REASON)


def _mark_excluded(df: DataFrame, *reasons: Column) -> DataFrame:
    """Set ``_reason`` to the first non-null of ``reasons`` for rows that are not already excluded."""
    existing_reason = [col(REASON)] if REASON in df.columns else []
    return df.withColumn(REASON, coalesce(*existing_reason, *reasons))


def _skip_reason(spec: TableSpec) -> Column:
    return when(is_blank(spec), BLANK).when(isnotnull(IS_STORED), ALREADY_STORED)


def _dangling_key_reason(spec: TableSpec) -> Column:
    return when(
        any_of(is_dangling_key(key.name) for key in spec.foreign_keys), BAD_PARENT
    )


def _with_stored_flag(
    delivered: SourceBatch, df: DataFrame, stored: DataFrame
) -> DataFrame:
    return delivered.look_up(df, stored.select(ID, lit(True).alias(IS_STORED)), ID)


def _with_first_seq_per_id(
    delivered: SourceBatch, df: DataFrame, eligible: Column
) -> DataFrame:
    """Add the ``seq`` of the first eligible row with the same id, or null for rows without an id."""
    is_candidate = isnotnull(ID) & eligible
    return with_group_minimum(
        df, delivered.groups(ID), SEQ, among=is_candidate, **{_FIRST_SEQ: col(SEQ)}
    )


def _is_duplicate() -> Column:
    return coalesce(col(SEQ) > col(_FIRST_SEQ), lit(False))


def _mark_duplicate_ids(delivered: SourceBatch, df: DataFrame) -> DataFrame:
    first_seq_df = _with_first_seq_per_id(delivered, df, _is_eligible())
    return _mark_excluded(first_seq_df, when(_is_duplicate(), REPEATED)).drop(
        _FIRST_SEQ
    )


def _mark_key_conflicts(
    delivered: SourceBatch, df: DataFrame, stored: DataFrame
) -> DataFrame:
    if not delivered.spec.unique_key:
        return df
    with_owner_df = with_key_owner(
        delivered, df.drop(RAW_KEY), stored, eligible=_is_eligible()
    )
    return _mark_excluded(with_owner_df, when(has_key_conflict(), KEY_TAKEN)).drop(
        "_holder", MATCH_KEY
    )


def _with_action(
    df: DataFrame,
    updates: Column | bool = False,
    harmless: Sequence[str] = SKIP_REASONS,
) -> DataFrame:
    """Add ``_action``: skip if the reason is in ``harmless``, reject for any other reason, else update or insert."""
    exclusion_action = when(col(REASON).isin(*harmless), SKIPPED).when(
        isnotnull(REASON), REJECTED
    )
    return df.withColumn(
        ACTION, exclusion_action.when(lit(updates), UPDATED).otherwise(INSERTED)
    )
