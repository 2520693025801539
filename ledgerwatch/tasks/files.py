"""Executor-side helpers for listing, reading and writing files on shared storage."""

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

Batches = Iterable[pa.RecordBatch]

BYTES_PER_BATCH = 16 * 1024 * 1024
_FILES_PER_BATCH = 5_000


def write_file_atomically(file_system: FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def _read(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as stream:
        return stream.read()


def _entries(file_system: FileSystem, folder: str, deep: bool) -> Iterator[FileInfo]:
    for entry in file_system.get_file_info(FileSelector(folder)):
        if entry.base_name.startswith(("_", ".")):
            continue
        if deep and entry.type == FileType.Directory:
            yield from _entries(file_system, entry.path, deep)
        else:
            yield entry


def open_folders(folder_uri: str, deep: bool, batches: Batches) -> Batches:
    """Expand each `is_folder` row into its entries, or recursively into its files if `deep`."""
    file_system, root = FileSystem.from_uri(folder_uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        listing = (
            entry
            for path in batch["path"].filter(batch["is_folder"]).to_pylist()
            for entry in _entries(file_system, posixpath.join(root, path), deep)
        )
        for entries in itertools.batched(listing, _FILES_PER_BATCH):
            columns = {
                "path": [posixpath.relpath(entry.path, root) for entry in entries],
                "is_folder": [entry.type == FileType.Directory for entry in entries],
                "modified_at": [entry.mtime for entry in entries],
            }
            yield pa.record_batch(columns, schema=batch.schema)


def _with_content(
    batches: Batches, get_content: Callable[[dict], bytes | None]
) -> Batches:
    for batch in batches:
        metadata = batch.select(
            [name for name in batch.column_names if name != "content"]
        )
        contents, buffered_bytes = [], 0
        for end, row in enumerate(batch.to_pylist(), start=1):
            contents.append(get_content(row))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                rows = metadata.slice(end - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def fetch(folder_uri: str, batches: Batches) -> Batches:
    """Read each `path` under `folder_uri` into `content`, which is null for unreadable files."""
    file_system, root = FileSystem.from_uri(folder_uri)

    def read_content(row: dict) -> bytes | None:
        try:
            return _read(file_system, f"{root}/{row['path']}")
        except OSError:
            return None

    return _with_content(batches, read_content)


def deliver(folder_uri: str, batches: Batches) -> Batches:
    """Write each file that `is_due` or is missing, then read every row's `content` from storage."""
    file_system, root = FileSystem.from_uri(folder_uri)

    def write_and_read_back(row: dict) -> bytes:
        path = f"{root}/{row['path']}"
        if row["is_due"] or file_system.get_file_info(path).type == FileType.NotFound:
            write_file_atomically(file_system, path, row["content"])
        return _read(file_system, path)

    return _with_content(batches, write_and_read_back)
