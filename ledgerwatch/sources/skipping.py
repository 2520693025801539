"""Data skipping for reading a few creditors' snapshots from large runs.

A job often needs only a few creditors from an old run: those that reappear after a gap, or whose
history is being corrected. With enough creditors every run has one, so partition pruning alone
still scans the whole history. Pushing down a CNPJ filter as well lets Parquet skip row groups and
pages that do not match. `sinks.write_clustered` writes files in a layout suited to this.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.ranking import top_n_per_group
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.schemas import SNAPSHOT_KEY
from ledgerwatch.sources import folders

# Limits on query plan size. A run that does not fit within them is scanned in full.
MAX_SCANS = 8
MAX_NAMES = 200

# Spark pushes down IN lists of up to ten values as equalities; longer ones only skip by min/max.
_NAMES_PER_LIST = 10


def _build_in_filter(cnpjs: Sequence[str]) -> Column:
    if len(cnpjs) <= _NAMES_PER_LIST:
        return F.col("cnpj").isin(*cnpjs)
    mid = len(cnpjs) // 2
    return _build_in_filter(cnpjs[:mid]) | _build_in_filter(cnpjs[mid:])


class FilteredScan(NamedTuple):
    """A single scan filtered to a set of runs and a set of creditors."""

    run_ids: frozenset[int] = frozenset()
    names: frozenset[str] = frozenset()

    @property
    def snapshots(self) -> int:
        """The maximum number of snapshots the scan can match."""
        return len(self.run_ids) * len(self.names)

    def condition(self) -> Column:
        """Return the predicate used for partition pruning and page skipping."""
        return F.col("run_id").isin(*sorted(self.run_ids)) & _build_in_filter(
            sorted(self.names)
        )


@dataclass(frozen=True)
class SnapshotScanPlan:
    """A plan for reading snapshots. Each run is read in full or by one filtered scan in `named`."""

    whole_runs: frozenset[int]
    named: tuple[FilteredScan, ...]

    @classmethod
    def of(
        cls,
        snapshots: DataFrame,
        whole_runs: Collection[int] = (),
        max_names: int = MAX_NAMES,
    ) -> Self:
        """Build a plan covering `snapshots` (`cnpj`, `run_id`) and all of `whole_runs`.

        Null keys are ignored. At most `max_names` + 1 creditors per run are collected to the driver.
        """
        keys_df = (
            snapshots.select(*SNAPSHOT_KEY)
            .dropna()
            .filter(~F.col("run_id").isin(*whole_runs))
        )
        limited_keys_df = top_n_per_group(
            keys_df.distinct(), ["run_id"], ["cnpj"], max_names + 1
        )
        cnpjs_by_run = dict(
            limited_keys_df.groupBy("run_id").agg(F.collect_list("cnpj")).collect()
        )
        return cls.packed(cnpjs_by_run, whole_runs, max_names)

    @classmethod
    def packed(
        cls,
        cnpjs_by_run: Mapping[int, Collection[str]],
        whole_runs: Collection[int] = (),
        max_names: int = MAX_NAMES,
    ) -> Self:
        """Greedily assign each run, fewest creditors first, to the scan whose cost grows least."""
        scans = [FilteredScan()] * MAX_SCANS
        full_scan_runs = set(whole_runs)
        for run_id in sorted(
            cnpjs_by_run.keys() - full_scan_runs,
            key=lambda run: (len(cnpjs_by_run[run]), run),
        ):
            candidates = [
                FilteredScan(
                    scan.run_ids | {run_id}, scan.names.union(cnpjs_by_run[run_id])
                )
                for scan in scans
            ]
            if eligible_indices := [
                i for i, scan in enumerate(candidates) if len(scan.names) <= max_names
            ]:
                best_index = min(
                    eligible_indices,
                    key=lambda i: candidates[i].snapshots - scans[i].snapshots,
                )
                scans[best_index] = candidates[best_index]
            else:
                full_scan_runs.add(run_id)
        return cls(
            frozenset(full_scan_runs), tuple(scan for scan in scans if scan.run_ids)
        )

    @property
    def run_ids(self) -> list[int]:
        """All run IDs covered by the plan."""
        return sorted(self.whole_runs.union(*[scan.run_ids for scan in self.named]))

    def read_by_run(self, df: DataFrame) -> DataFrame:
        """Apply the plan to a table partitioned by run.

        Returns a superset of the requested snapshots, each complete and included only once.
        """
        full_scan_filter = F.col("run_id").isin(*sorted(self.whole_runs))
        return union_all(
            map(df.where, [full_scan_filter, *map(FilteredScan.condition, self.named)])
        )

    def read(self, df: DataFrame, path: str) -> DataFrame:
        """Use `read_by_run` if `path` is partitioned by run, else one scan for all planned runs."""
        entry_names = set(folders.list_names(df.sparkSession, path))
        if not any(name.startswith("run_id=") for name in entry_names):
            return df.filter(F.col("run_id").isin(*self.run_ids))
        existing_run_ids = {
            run_id for run_id in self.run_ids if f"run_id={run_id}" in entry_names
        }
        filtered_scans = tuple(
            scan for scan in self.named if scan.run_ids & existing_run_ids
        )
        return replace(self, named=filtered_scans).read_by_run(df)
