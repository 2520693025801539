"""The stored snapshots of a dataset, with an index of the latest two per creditor."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.diff import (
    pair_consecutive_snapshots,
    prepare_latest_comparison,
)
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import order_columns
from ledgerwatch.operators.snapshots import (
    DIGEST_TYPE,
    content_digest,
    run_order_window,
    get_latest_runs,
    get_latest_snapshots,
)
from ledgerwatch.schemas import COMMITMENT_AMOUNTS, SNAPSHOT_KEY
from ledgerwatch.sources import folders
from ledgerwatch.sources.index import SEGMENT, IndexSpec, TableIndex
from ledgerwatch.sources.sinks import (
    recover_pending_rewrites,
    write_runs,
    write_snapshots,
)
from ledgerwatch.sources.tables import (
    STORED_TABLES,
    read_table,
    load_segmented_table,
    table_path,
)
from ledgerwatch.sources.workspace import Workspace

_MAX_AGG_COLUMNS = (
    "highest_id",
    "extracted_at",
    "stored_at",
    "from_monitor",
    *COMMITMENT_AMOUNTS,
)


def describe_snapshots(df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate stored rows to one row per snapshot, with its `row_count` and content `digest`.

    Also includes the latest `extracted_at` and `stored_at`, and commitment amounts that are null
    only if null in every row. Rows from the monitor (`from_monitor`) are ordered by their
    `position` in the response, so their digest does not depend on `row_id`.
    """
    from_monitor = (
        F.col("position").isNotNull() if "position" in df.columns else F.lit(False)
    )
    content_columns = df.drop(*SNAPSHOT_KEY, *group_columns, "row_id").columns
    return df.groupBy(*group_columns, *SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        content_digest(content_columns, F.when(~from_monitor, F.col("row_id"))).alias(
            "digest"
        ),
        F.max("row_id").alias("highest_id"),
        F.max("data_hora_extracao").alias("extracted_at"),
        F.max("stored_at").alias("stored_at"),
        F.max(from_monitor).alias("from_monitor"),
        *[F.max(name).alias(name) for name in COMMITMENT_AMOUNTS],
    )


def _get_last_n_entries(count: int, entries: DataFrame) -> DataFrame:
    recency_rank = F.dense_rank().over(run_order_window().orderBy(F.desc("run_id")))
    return entries.withColumn("place", recency_rank).filter(F.col("place") <= count)


_RECENT_SNAPSHOTS_INDEX = IndexSpec(
    key=SNAPSHOT_KEY,
    describe=lambda df: describe_snapshots(df, SEGMENT),
    views={
        "latest": partial(_get_last_n_entries, 1),
        "last_two": partial(_get_last_n_entries, 2),
    },
)


@dataclass(frozen=True)
class StoredTable:
    """The snapshot table for a dataset ('budget' or 'commitments') in an input directory."""

    spark: SparkSession
    folder: str
    dataset: str

    @property
    def path(self) -> str:
        """The table's storage path."""
        return table_path(self.folder, STORED_TABLES[self.dataset])

    def index(self) -> TableIndex:
        """Return the index, based on the table's current file listing."""
        table = load_segmented_table(
            self.spark, self.folder, STORED_TABLES[self.dataset]
        )
        return TableIndex(table, _RECENT_SNAPSHOTS_INDEX)

    def rows(self) -> DataFrame:
        """Read all rows, raising an error if the table is missing."""
        return read_table(self.spark, self.folder, STORED_TABLES[self.dataset])

    def snapshots(self) -> DataFrame:
        """Return `describe_snapshots` for the whole table, using the index where possible.

        The result is empty if the table is missing.
        """
        return (
            self.index()
            .entries()
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("digest").cast(DIGEST_TYPE).alias("digest"),
                *[F.max(name).alias(name) for name in _MAX_AGG_COLUMNS],
            )
        )

    def recent(self) -> DataFrame:
        """Return a superset of the rows in each creditor's latest two snapshots."""
        return self._view("last_two")[0]

    def last_two(
        self, get_optional_measures: Callable[[DataFrame], Sequence[str]] = lambda _: ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `recent` rows and the snapshot pairs to compare, given the optional measures."""
        df, can_skip_runs = self._view("last_two")
        if can_skip_runs:
            return prepare_latest_comparison(df, get_optional_measures(df))
        return df, pair_consecutive_snapshots(
            df, get_optional_measures(df), latest_only=True
        )

    def latest(self) -> DataFrame:
        """Return the rows of each creditor's latest snapshot."""
        df, can_skip_runs = self._view("latest")
        if can_skip_runs:
            return get_latest_snapshots(df)
        return join_lookup(df, get_latest_runs(df), SNAPSHOT_KEY, "left_semi")

    def finish_writes(self) -> None:
        """Complete any interrupted `put`."""
        recover_pending_rewrites(self.spark, self.path, write_runs)

    def put(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        run_ids: Iterable[int],
        withdrawn: DataFrame | None = None,
        last_id: int | None = None,
    ) -> None:
        """Assign new row IDs, upsert with `write_snapshots`, and refresh the index.

        IDs follow `order_by` within each snapshot and start after `last_id`, which defaults to the
        highest ID the table has ever had.
        """
        self.finish_writes()
        index = self.index()
        last_id = index.highest_id("row_id") if last_id is None else last_id
        with Workspace(self.spark) as workspace:
            numbered_df = number_rows(
                df, [], ["run_id", "cnpj", *order_by], "row_id", stage=workspace.stage
            )
            numbered_df = numbered_df.withColumn("row_id", F.col("row_id") + last_id)
            numbered_df = order_columns(numbered_df, index.table.schema.names)
            write_snapshots(numbered_df, self.path, run_ids, withdrawn)
        self.index().refresh()

    def _view(self, name: str) -> tuple[DataFrame, bool]:
        """Return an index view (or all rows if unavailable) and whether run pruning skips files."""
        if (df := self.index().view(name)) is not None:
            return df, False
        return self.rows(), not folders.is_file(self.spark, self.path)
