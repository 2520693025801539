"""Partitioning, indexing and compaction of an endpoint's landing table.

Responses are partitioned by run if the request key includes one, otherwise by UTC fetch date.
Requests in date-partitioned tables are repeated in every run. Their index tracks each request's
effective response, so a body is classified once and is no longer read after it is superseded.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import DIGEST_TYPE, collect_run_ids
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources import folders
from ledgerwatch.sources.endpoints import Endpoint
from ledgerwatch.sources.index import SEGMENT, IndexSpec, TableIndex
from ledgerwatch.sources.responses import (
    allow_duplicate_json_keys,
    answers,
    classify,
    select_effective_responses,
    read_raw_responses,
)
from ledgerwatch.sources.segments import SegmentedTable
from ledgerwatch.sources.sinks import (
    recover_pending_rewrites,
    read_or_empty,
    rewrite_table,
    write_runs,
    write_table,
)
from ledgerwatch.sources.tables import (
    LANDING_DATE_COLUMN,
    load_segmented_table,
    table_path,
)

_DECIDING = "deciding"
_FILE = "source_file"


def _response_id_hash() -> Column:
    return F.xxhash64("response_id").cast(DIGEST_TYPE)


def _compute_run_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(SEGMENT, "run_id").agg(
        F.count("*").alias("row_count"),
        F.max("response_id").alias("highest_id"),
        F.sum(_response_id_hash()).alias("id_digest"),
    )


def _build_response_index_spec(endpoint: Endpoint) -> IndexSpec:
    def build_entries(rows: DataFrame) -> DataFrame:
        return (
            classify(rows, endpoint)
            .groupBy(SEGMENT, *endpoint.request, "response_id", "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.col("response_id").alias("highest_id"),
            )
        )

    views = {_DECIDING: lambda entries: select_effective_responses(entries, endpoint)}
    return IndexSpec(["response_id"], build_entries, views)


@dataclass(frozen=True)
class LandedTable:
    """An endpoint's landing table in an input folder. Unless noted, the table need not exist."""

    spark: SparkSession
    folder: str
    endpoint: Endpoint

    @property
    def path(self) -> str:
        """The table's storage path."""
        return table_path(self.folder, self.endpoint.table)

    @property
    def is_by_run(self) -> bool:
        """Whether the request key includes `run_id`."""
        return "run_id" in self.endpoint.request

    def index(self) -> TableIndex:
        """Return the index for the table's current file listing."""
        allow_duplicate_json_keys(self.spark)
        if self.is_by_run:
            return TableIndex(self._listed(), IndexSpec(["run_id"], _compute_run_stats))
        return TableIndex(self._listed(), _build_response_index_spec(self.endpoint))

    def rows(self, since: datetime | None = None) -> DataFrame:
        """Read all responses, or those fetched from `since` on, pruning earlier date partitions."""
        schema = f"{TABLE_SCHEMAS[self.endpoint.table]}, {LANDING_DATE_COLUMN} date"
        df = read_or_empty(self.spark, self.path, schema)
        if since:
            date_col = F.col(LANDING_DATE_COLUMN)
            start_date = since.astimezone(timezone.utc).date()
            df = df.filter(
                (date_col.isNull() | (date_col >= start_date))
                & (F.col("fetched_at") >= since)
            )
        return df.drop(LANDING_DATE_COLUMN)

    def current(self) -> DataFrame:
        """Return a superset of every request's effective response. The table must exist."""
        df = (
            self.index().view(_DECIDING, only_picked=True)
            if not self.is_by_run
            else None
        )
        return (
            read_raw_responses(self.spark, self.folder, self.endpoint)
            if df is None
            else df
        )

    def answers(self, predicate: Column) -> DataFrame:
        """Return the latest successful response, classified, per request matching `predicate`.

        The table must exist.
        """
        return answers(
            classify(self.current().filter(predicate), self.endpoint), self.endpoint
        )

    def removed(self) -> DataFrame:
        """Return the `row_count` and `id_digest` of rows removed by compaction, per request."""
        key_schema = self._listed().read([]).select(*self.endpoint.request).schema
        schema = StructType(
            [
                *key_schema,
                *StructType.fromDDL(f"row_count long, id_digest {DIGEST_TYPE}"),
            ]
        )
        return read_or_empty(self.spark, f"{self.path}.compaction/removed", schema)

    def run_totals(self) -> DataFrame:
        """Return partial `row_count` and `id_digest` sums per run, including removed rows."""
        columns = ["run_id", "row_count", "id_digest"]
        live_totals = self.index().entries().select(*columns)
        is_compacted = folders.exists(self.spark, f"{self.path}.compaction")
        return (
            live_totals.union(self.removed().select(*columns))
            if is_compacted
            else live_totals
        )

    def append(self, responses: DataFrame) -> None:
        """Append responses. A table created externally without partitions stays unpartitioned."""
        df, partition_by = self._partitioned(responses)
        if self._is_flat():
            df = df.drop(LANDING_DATE_COLUMN)
            partition_by = None
        df.write.parquet(self.path, mode="append", partitionBy=partition_by)

    def finish_compaction(self) -> None:
        """Complete an interrupted compaction, if there is one."""
        recover_pending_rewrites(self.spark, self.path, self._install)

    def compact(self, source: "LandedTable | None" = None) -> None:
        """Deduplicate to one response per request and record how many rows were removed.

        Keeps the latest successful response, or the latest response if none succeeded. Files in
        `source` that have not been ingested yet are merged in without being modified. Runs without
        new rows are not rewritten, and superseded bodies are not parsed again.
        """
        self.finish_compaction()
        self.index().refresh()
        marker_dir = f"{self.path}.compaction/segments"
        seen = set(folders.list_names(self.spark, marker_dir))
        target_table = self._listed()
        source_table = (source or self)._listed()
        target_pending, source_pending = (
            [
                name
                for name, fingerprint in table.segments.items()
                if fingerprint not in seen
            ]
            for table in (target_table, source_table)
        )
        if not (target_pending or source_pending) and folders.exists(
            self.spark, self.path
        ):
            return
        incoming_df = self._untaken(source_table, source_pending if source else [])
        needs_rewrite = F.lit(True)
        if self.is_by_run and not self._is_flat():
            affected_runs = (
                target_table.read(target_pending)
                .select("run_id")
                .union(incoming_df.select("run_id"))
            )
            needs_rewrite = F.col("run_id").isin(
                collect_run_ids(affected_runs, "run_id")
            )
        rewrite_table(
            self.spark,
            self.path,
            lambda: self._draft(target_table, incoming_df, needs_rewrite),
            self._install,
        )
        index = self.index()
        index.refresh()
        processed = {
            *index.table.segments.values(),
            *(source_table.segments.values() if source else ()),
        }
        for fingerprint in processed - seen:
            folders.mark(self.spark, f"{marker_dir}/{fingerprint}")

    def _listed(self) -> SegmentedTable:
        return load_segmented_table(self.spark, self.folder, self.endpoint.table)

    def _is_flat(self) -> bool:
        names = folders.list_names(self.spark, self.path)
        return any("=" not in name and not folders.is_hidden(name) for name in names)

    def _partitioned(self, responses: DataFrame) -> tuple[DataFrame, str]:
        df = responses.select(
            *StructType.fromDDL(TABLE_SCHEMAS[self.endpoint.table]).names
        )
        if self.is_by_run:
            return df, "run_id"
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int")
        )
        return df.withColumn(LANDING_DATE_COLUMN, utc_date), LANDING_DATE_COLUMN

    def _untaken(self, source: SegmentedTable, names: Iterable[str]) -> DataFrame:
        """Read the named segments of `source`, excluding files that were already ingested."""
        file_id = F.concat_ws(
            " ",
            "_metadata.file_path",
            F.unix_micros("_metadata.file_modification_time"),
        )
        ingested = read_or_empty(
            self.spark, f"{self.path}.compaction/taken", f"{_FILE} string"
        )
        return join_lookup(
            source.read(names, **{_FILE: file_id}), ingested, [_FILE], "left_anti"
        )

    def _draft(
        self, own: SegmentedTable, incoming_df: DataFrame, is_due: Column
    ) -> DataFrame:
        """Return the retained responses with their removal totals, plus one row per ingested file.

        Both go into one staging table so that they are committed together.
        """
        request_key = self.endpoint.request
        columns = own.schema.names
        existing_df = self.current() if own.segments else self.rows()
        candidates = existing_df.filter(is_due).unionByName(incoming_df.drop(_FILE))
        candidates = classify(candidates, self.endpoint).select(*columns, "outcome")
        retained_df = select_effective_responses(candidates, self.endpoint)
        row_stats = {"row_count": F.lit(1), "id_digest": _response_id_hash()}
        landed_stats = (
            union_all([self.rows(), incoming_df])
            .withColumns(row_stats)
            .select(*request_key, *row_stats)
        )
        totals = (
            landed_stats.unionByName(self.removed())
            .filter(is_due)
            .groupBy(*request_key)
        )
        totals = totals.agg(*[F.sum(name).alias(name) for name in row_stats])
        removed_stats = {name: F.col(name) - value for name, value in row_stats.items()}
        retained_df = (
            retained_df.join(totals, [*request_key])
            .withColumns(removed_stats)
            .select(*columns, *row_stats)
        )
        return union_all([retained_df, incoming_df.select(_FILE).distinct()])

    def _install(self, staged_df: DataFrame, path: str) -> None:
        retained_df = staged_df.filter(F.col(_FILE).isNull())
        ingested_files = staged_df.select(_FILE).dropna()
        df, partition_by = self._partitioned(retained_df)
        removed_stats = retained_df.filter("row_count > 0").select(
            *self.removed().columns
        )
        write_removed = write_runs if self.is_by_run else write_table
        by_run = self.is_by_run and not self._is_flat()
        run_concurrently(
            self.spark,
            lambda: (
                write_runs(df, path) if by_run else write_table(df, path, partition_by)
            ),
            lambda: write_removed(removed_stats, f"{path}.compaction/removed"),
            lambda: ingested_files.write.parquet(
                f"{path}.compaction/taken", mode="append"
            ),
        )
        folders.mark(self.spark, f"{path}/_SUCCESS")
