"""Master table of commitment items, kept in sync with corrected and withdrawn snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_values
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import (
    DIGEST_TYPE,
    find_changed_snapshots,
    collect_run_ids,
    filter_to_snapshots,
    find_withdrawn_snapshots,
)
from ledgerwatch.schemas import COMMITMENT_AMOUNTS, MONEY_TYPE, SNAPSHOT_KEY
from ledgerwatch.sources.sinks import KeyedTable, read_or_empty, write_snapshots
from ledgerwatch.sources.skipping import SnapshotScanPlan
from ledgerwatch.sources.tables import ITEM_KEY
from ledgerwatch.sources.workspace import Workspace

_ITEM = ("cnpj", *ITEM_KEY)
_KEYS = ", ".join(f"{name} string" for name in _ITEM)
_AMOUNTS = ", ".join(f"{name} {MONEY_TYPE}" for name in COMMITMENT_AMOUNTS)
_MASTER = (
    f"{_KEYS}, first_run_id bigint, last_run_id bigint, snapshots bigint, active boolean, "
    f"{_AMOUNTS}, merge_no int"
)
_REGISTER = f"cnpj string, run_id bigint, row_count bigint, digest {DIGEST_TYPE}, corrects boolean, merge_no int"


def _get_last_merge_no(table: KeyedTable) -> int:
    return (
        (table.read().agg(F.max("merge_no")).first()[0] or 0) if table.exists() else 0
    )


class ItemMaster:
    """One row per item seen in any snapshot, with its first run, last run and snapshot count.

    A merge writes each snapshot's items to a log partitioned by run, records the snapshot's digest
    in a registry, and only then updates the master. Master rows store their merge number, so the
    next merge completes an interrupted one without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = f"{folder}/item_log"
        self._master = KeyedTable(
            spark, f"{folder}/items", ["cnpj"], StructType.fromDDL(_MASTER)
        )
        registry_schema = StructType.fromDDL(_REGISTER)
        self._register = KeyedTable(
            spark, f"{folder}/merged_snapshots", SNAPSHOT_KEY, registry_schema
        )

    def read(self) -> DataFrame:
        """Read all items. An item is `active` if it appears in its creditor's latest snapshot."""
        return self._master.read().drop("merge_no")

    def merge(
        self, items: DataFrame, snapshots: DataFrame, whole_runs: Sequence[int] = ()
    ) -> None:
        """Merge new and changed snapshots into the master table.

        `snapshots` holds snapshot metadata, including digests, and `items` holds their rows with
        normalized keys. A new snapshot is merged incrementally regardless of arrival order, reading
        only its own rows and its creditor's master rows. A creditor's items are rebuilt from the
        log if a previously merged snapshot has changed, or if it belongs to one of `whole_runs`
        and is no longer in `snapshots`.
        """
        with Workspace(self._spark) as workspace:
            registry = self._register.read()
            withdrawn = find_withdrawn_snapshots(
                registry.filter("digest IS NOT NULL"), snapshots, whole_runs
            )
            pending = union_all(
                [find_changed_snapshots(snapshots, registry), withdrawn]
            )
            merged_keys = registry.select(*SNAPSHOT_KEY, F.lit(True).alias("corrects"))
            pending = workspace.stage(
                pending.join(merged_keys, [*SNAPSHOT_KEY], "left").fillna(
                    {"corrects": False}
                )
            )
            if run_ids := collect_run_ids(pending, "run_id"):
                pending_items = filter_to_snapshots(items, pending, run_ids)
                deduplicated = last_values(
                    pending_items, [*_ITEM, "run_id"], COMMITMENT_AMOUNTS
                )
                write_snapshots(deduplicated, self._log, run_ids)
                merge_no = F.lit(_get_last_merge_no(self._register) + 1)
                self._register.replace(
                    pending.withColumn("merge_no", merge_no).select(*registry.columns)
                )
            self._apply(workspace)

    def _apply(self, workspace: Workspace) -> None:
        """Apply the registry's pending merges to the master table."""
        creditor_window = Window.partitionBy("cnpj")
        has_digest = F.col("digest").isNotNull()
        is_pending = F.col("merge_no") > _get_last_merge_no(self._master)
        needs_rebuild = F.bool_or(is_pending & F.col("corrects")).over(creditor_window)
        snapshots = self._register.read().withColumns(
            {
                "is_touched": F.bool_or(is_pending).over(creditor_window),
                "is_rebuilt": needs_rebuild,
                "is_read": has_digest & (is_pending | needs_rebuild),
            }
        )
        snapshots = workspace.stage(snapshots.filter("is_touched"))
        if snapshots.isEmpty():
            return
        creditors = snapshots.groupBy("cnpj", "is_rebuilt").agg(
            F.max(F.when(has_digest, F.col("run_id"))).alias("run_id"),
            F.max("merge_no").alias("merge_no"),
        )
        item_log = read_or_empty(
            self._spark, self._log, f"{_KEYS}, {_AMOUNTS}, run_id bigint"
        )
        initial_stats = {
            "first_run_id": F.col("run_id"),
            "last_run_id": F.col("run_id"),
            "snapshots": F.lit(1),
        }
        snapshots_to_read = snapshots.filter("is_read")
        scan_plan = SnapshotScanPlan.of(snapshots_to_read)
        incoming_items = filter_to_snapshots(
            scan_plan.read(item_log, self._log), snapshots_to_read, scan_plan.run_ids
        ).withColumns(initial_stats)
        incremental_creditors = creditors.filter("NOT is_rebuilt")
        existing_items = join_lookup(
            self.read(), incremental_creditors, ["cnpj"], "left_semi"
        )
        items = (
            union_all([incoming_items, existing_items])
            .groupBy(*_ITEM)
            .agg(
                F.min("first_run_id").alias("first_run_id"),
                F.max("last_run_id").alias("last_run_id"),
                F.sum("snapshots").alias("snapshots"),
                *[
                    F.max_by(name, "last_run_id").alias(name)
                    for name in COMMITMENT_AMOUNTS
                ],
            )
        )
        items = join_lookup(items, creditors, ["cnpj"])
        items = items.withColumn("active", F.col("last_run_id") == F.col("run_id"))
        self._master.replace(
            items.select(*StructType.fromDDL(_MASTER).names), cleared=creditors
        )
