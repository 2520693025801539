"""Sidecar index for finding the current rows of an append-only history table.

The index is stored next to its table. Its registry summarizes each segment once, in a few narrow
entries. A view selects the current entries, such as each creditor's last two snapshots. Segments
with at least half of their rows selected are read in place; selected rows from all other segments
are copied into one dataset. A view therefore reads at most twice the rows it needs, however they
are distributed, and maintenance cost is roughly proportional to the volume of new data.

Readers never write. They include segments added since the last refresh and fall back to a full
scan if an indexed segment has changed, so a missing or stale index affects only performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.segments import Manifest, SegmentedTable
from ledgerwatch.sources.sinks import create_empty_df, read_or_empty, write_table

SEGMENT = "_segment"
_FINGERPRINT = "segment_fingerprint"


@dataclass(frozen=True)
class IndexSpec:
    """Definition of an index's entries and views.

    `describe` aggregates rows tagged with `SEGMENT` into one entry per segment and `key`, with
    `row_count` and `highest_id`. Each function in `views` selects a subset of the entries; adding
    entries must never cause it to select one that it previously excluded.
    """

    key: Sequence[str]
    describe: Callable[[DataFrame], DataFrame]
    views: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)


class TableIndex:
    """A table's index, built from an `IndexSpec`. Only the table's single writer may update it."""

    def __init__(self, table: SegmentedTable, kind: IndexSpec):
        self.table = table
        self._kind = kind
        self._spark = table.spark
        self._register_path = f"{table.index_folder}/register"

    def entries(self) -> DataFrame:
        """Return index entries for the whole table, scanning only new segments."""
        entries = self._describe_unnamed(self.table.new)
        if self.table.known:
            entries = entries.unionByName(
                self._registered(self.table.known).drop(_FINGERPRINT)
            )
        return entries.drop(SEGMENT)

    def highest_id(self, id_column: str) -> int:
        """Return the highest ID the table has ever contained, or 0 if there is none."""
        max_new_id = (
            self.table.new
            and self.table.read(self.table.new).agg(F.max(id_column)).first()[0]
        )
        return max(max_new_id or 0, self.table.manifest.highest_id)

    def view(self, view_name: str, only_picked: bool = False) -> DataFrame | None:
        """Return a superset of the rows a view selects, or `None` if a full scan is required.

        With `only_picked`, unselected rows in segments read in place are dropped after the scan.
        """
        table = self.table
        if not table.has_only_grown:
            return None
        df = table.read(table.manifest.in_place[view_name])
        if only_picked:
            selected_keys = self._picked(view_name).select(*self._kind.key)
            matched_df = join_lookup(
                df, selected_keys, selected_keys.columns, "left_semi"
            )
            df = order_columns(matched_df, df.columns)
        copied_df = self._copies(view_name).drop(_FINGERPRINT)
        return df.unionByName(copied_df).unionByName(table.read(table.new))

    def refresh(self) -> None:
        """Sync with added, changed and removed segments. Readers never see a partial refresh."""
        table, previous = self.table, self.table.manifest
        if table.segments == previous.segments:
            return
        row_counts, max_id = {
            name: previous.sizes[name] for name in table.known
        }, previous.highest_id
        row_counts |= dict.fromkeys(table.new, 0)
        stats = (
            self._register_new()
            .groupBy(SEGMENT)
            .agg(F.sum("row_count"), F.max("highest_id"))
        )
        for name, row_count, segment_max_id in stats.collect():
            row_counts[name], max_id = row_count, max(max_id, segment_max_id)
        view_writers = [
            partial(self._write_view, name, row_counts) for name in self._kind.views
        ]
        in_place = dict(
            zip(self._kind.views, run_concurrently(self._spark, *view_writers))
        )
        fields = table.schema.jsonValue()["fields"]
        table.commit(
            Manifest(
                previous.number + 1,
                table.segments,
                row_counts,
                fields,
                in_place,
                max_id,
            )
        )

    def _describe_unnamed(self, segment_names: Sequence[str]) -> DataFrame:
        return self._kind.describe(
            self.table.read(segment_names, **{SEGMENT: F.lit("")})
        )

    def _entry_schema(self) -> StructType:
        return _add_fingerprint_field(self._describe_unnamed([]).schema)

    def _registered(self, segments: Mapping[str, str]) -> DataFrame:
        registry = read_or_empty(self._spark, self._register_path, self._entry_schema())
        return registry.filter(F.col(_FINGERPRINT).isin([*segments.values()]))

    def _new_segments(self) -> dict[str, str]:
        return {name: self.table.segments[name] for name in self.table.new}

    def _register_new(self) -> DataFrame:
        if new_segments := self._new_segments():
            df = self.table.read(new_segments, **{SEGMENT: self.table.segment_name()})
            fingerprint = F.create_map(*map(F.lit, chain(*new_segments.items())))[
                F.col(SEGMENT)
            ]
            entries = self._kind.describe(df).withColumn(_FINGERPRINT, fingerprint)
            writer = entries.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self._register_path, mode="overwrite", partitionBy=_FINGERPRINT
            )
        return self._registered(new_segments)

    def _view_folder(self, view_name: str, ahead: int = 0) -> str:
        """Return the view's path. Two paths alternate so a refresh leaves the live one intact."""
        return f"{self.table.index_folder}/{view_name}-{(self.table.manifest.number + ahead) % 2}"

    def _picked(self, view_name: str) -> DataFrame:
        path = f"{self._view_folder(view_name)}/entries"
        return self._spark.read.schema(self._entry_schema()).parquet(path)

    def _copies(self, view_name: str) -> DataFrame:
        schema = _add_fingerprint_field(self.table.schema)
        if not self.table.manifest.number:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._view_folder(view_name)}/rows"
        )

    def _write_view(self, view_name: str, row_counts: Mapping[str, int]) -> list[str]:
        """Write a view's entries and its copied rows; return the segments read in place."""
        table = self.table
        key = self._kind.key
        folder = self._view_folder(view_name, ahead=1)
        if table.has_only_grown:
            entries = self._picked(view_name).unionByName(
                self._registered(self._new_segments())
            )
        else:
            entries = self._registered(table.segments)
        selected = self._kind.views[view_name](entries).select(*entries.columns)
        selected = write_table(selected, f"{folder}/entries")
        selected_counts = selected.groupBy(SEGMENT).sum("row_count").collect()
        in_place = sorted(
            segment
            for segment, count in selected_counts
            if 2 * count >= row_counts[segment]
        )

        join_keys = [_FINGERPRINT, *key]
        sparse_entries = selected.filter(~F.col(SEGMENT).isin(in_place)).select(
            SEGMENT, *join_keys
        )
        copied_df = self._copies(view_name)
        if len(in_place) < len(selected_counts):
            missing = sparse_entries.join(
                copied_df.select(*join_keys).distinct(), join_keys, "left_anti"
            )
            segment_names = missing.agg(F.collect_set(SEGMENT)).first()[0]
            df = table.read(segment_names, **{SEGMENT: table.segment_name()})
            retained_df = join_lookup(copied_df, sparse_entries, join_keys, "left_semi")
            copied_df = retained_df.unionByName(
                join_lookup(df, missing, [SEGMENT, *key]).drop(SEGMENT)
            )
        else:
            copied_df = copied_df.limit(0)
        write_table(copied_df.sortWithinPartitions(*key), f"{folder}/rows")
        return in_place


def _add_fingerprint_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_FINGERPRINT, StringType())])
