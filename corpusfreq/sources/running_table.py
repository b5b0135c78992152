"""Aggregate tables that are updated incrementally per batch or load, without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from corpusfreq.sources.store import Change, Store

LEVEL_RATIO = 2


@dataclass(frozen=True)
class IncrementalTable:
    """A table with one row per ``keys`` and order-independent ``measures``, such as sum and min.

    As in an LSM tree, each update is written as a new level. The newest levels are compacted into
    it once they reach similar sizes, so level sizes decrease geometrically. Both the rewrites per
    row and the levels merged on read are logarithmic, and small updates do not rewrite a large
    table. Merged rows that fail the SQL predicate ``keep`` are deleted.
    """

    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]
    name: str = "level"
    keep: str = "true"

    def add(self, df: DataFrame, store: Store, change: Change | None = None) -> None:
        """Upsert ``df``, aggregating the measures of existing keys, and commit ``change``."""
        commit_table_updates(store, [(self, df)], change)

    def read(self, store: Store) -> DataFrame:
        """Read the merged table as of the last commit."""
        df = self.unmerged(store)
        return self.merge(df) if len(self.levels(store)) > 1 else df

    def unmerged(self, store: Store) -> DataFrame:
        """Read all levels without merging them, so callers can filter by key first."""
        return store.read(*self.levels(store))

    def merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.measures.items())
        return df.groupBy(*self.keys).agg(*agg_exprs).filter(self.keep)

    def levels(self, store: Store) -> list[str]:
        """Return the names of this table's levels in ``store``, oldest first."""
        return [name for name in store.tables if name.startswith(f"{self.name}-")]


def commit_table_updates(
    store: Store,
    updates: Sequence[tuple[IncrementalTable, DataFrame]],
    change: Change | None = None,
    overwrites: Mapping[str, DataFrame] | None = None,
) -> None:
    """Upsert into incremental tables and overwrite regular tables in one atomic commit."""
    tables = dict(overwrites or {})
    compacted_levels = []
    for table, df in updates:
        df = df.select(*table.keys, *table.measures)
        levels_to_compact = _get_levels_to_compact(table, store)
        if levels_to_compact:
            df = df.unionByName(store.read(*levels_to_compact))
        tables[f"{table.name}-{store.version + 1:010d}"] = table.merge(df)
        compacted_levels += levels_to_compact
    store.commit(tables, change, compacted_levels)


def _get_levels_to_compact(table: IncrementalTable, store: Store) -> list[str]:
    candidates, total_size = [], 0
    for level in reversed(table.levels(store)):
        size = store.size_of(level)
        if candidates and size > LEVEL_RATIO * total_size:
            break
        candidates = [*candidates, level]
        total_size = total_size + size
    return candidates if len(candidates) > 1 else []
