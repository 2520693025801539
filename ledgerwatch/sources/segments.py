"""Track a table's segments against a manifest of those already indexed.

A segment is a partition directory, or a single file if the table is unpartitioned. Its fingerprint
changes whenever its files do, so a listing detects changes from any writer. The manifest also
serves as the table's schema registry, so Parquet footers are only read for new segments.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.sources import folders
from ledgerwatch.sources.sinks import create_empty_df


@dataclass(frozen=True)
class Manifest:
    """Table metadata as of the last indexing; `number` is 0 if the table was never indexed.

    `segments` and `sizes` hold each segment's fingerprint and row count, and `fields` holds every
    column seen so far. `in_place` maps each index view to the segments it reads directly.
    """

    number: int = 0
    segments: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    fields: list[dict] = field(default_factory=list)
    in_place: dict[str, list[str]] = field(default_factory=dict)
    highest_id: int = 0


class SegmentedTable:
    """A table's current segment listing and latest manifest. The table need not exist.

    With `allow_extra_columns`, the table may have columns that are not in `schema_ddl`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        allow_extra_columns: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.index_folder = f"{path}.index"
        self._declared = StructType.fromDDL(schema_ddl)
        self._is_open = allow_extra_columns

    @cached_property
    def manifest(self) -> Manifest:
        """The latest manifest."""
        folder = f"{self.index_folder}/manifests"
        names = [
            name for name in folders.list_names(self.spark, folder) if name[0].isdigit()
        ]
        if not names:
            return Manifest()
        return Manifest(**folders.read_json(self.spark, f"{folder}/{names[-1]}"))

    @cached_property
    def segments(self) -> dict[str, str]:
        """The fingerprint of each segment, by name."""
        return folders.get_segment_fingerprints(self.spark, self.path)

    @cached_property
    def known(self) -> dict[str, str]:
        """The segments whose fingerprints match the manifest."""
        return dict(self.segments.items() & self.manifest.segments.items())

    @property
    def new(self) -> list[str]:
        """The segments added or modified since the latest manifest."""
        return sorted(self.segments.keys() - self.known.keys())

    @property
    def has_only_grown(self) -> bool:
        """Whether a manifest exists and none of its segments have been modified or deleted."""
        return self.manifest.number > 0 and self.known == self.manifest.segments

    @cached_property
    def schema(self) -> StructType:
        """The merged schema: declared columns, then manifest columns, then any in new segments."""
        fields = [
            *self._declared,
            *StructType.fromJson({"fields": self.manifest.fields}),
        ]
        if self._is_open and self.new:
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            fields += reader.parquet(*self._paths(self.new)).schema
        normalize_case = (
            str
            if self.spark.conf.get("spark.sql.caseSensitive") == "true"
            else str.lower
        )
        fields_by_name = {}
        for column in fields:
            fields_by_name.setdefault(normalize_case(column.name), column)
        return StructType(list(fields_by_name.values()))

    def read(self, names: Iterable[str] | None = None, **more: Column) -> DataFrame:
        """Read the named segments (default: all); `more` adds string columns of file metadata."""
        reader = self.spark.read.schema(self.schema)
        paths = self._paths(self.segments if names is None else names)
        if not paths:
            empty_df = create_empty_df(self.spark, self.schema)
            return empty_df.withColumns(dict.fromkeys(more, F.lit("")))
        if len(paths) == len(self.segments):
            df = reader.parquet(self.path)
        else:
            df = reader.option("basePath", self.path).parquet(*paths)
        undeclared_columns = set(df.columns) - set(self.schema.names)
        return df.withColumns(more).drop(*undeclared_columns)

    def segment_name(self) -> Column:
        """Return a column with the name of each row's source segment."""
        table_dir = f"/{self.path.rpartition('/')[2]}/"
        file_path = F.concat("_metadata.file_path", F.lit("/"))
        encoded_name = F.substring_index(
            F.substring_index(file_path, table_dir, -1), "/", 1
        )
        return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))

    def commit(self, manifest: Manifest) -> None:
        """Atomically commit `manifest` as the latest version."""
        path = f"{self.index_folder}/manifests/{manifest.number:010d}.json"
        folders.write_json(self.spark, path, asdict(manifest))
        self.manifest, self.known = manifest, manifest.segments

    def _paths(self, names: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}".rstrip("/") for name in names]
