"""Compaction of the small files produced by repeated appends."""

import math
import threading
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import session_settings, run_concurrently
from tillflow.sources.versioned import (
    ADOPTED_FILES_GLOB,
    UncommittedWrite,
    Partition,
    VersionedTable,
    parse_partition_values,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Output files are built from whole input splits, so smaller splits give more even file sizes.
_SPLITS_PER_FILE = 8
# The split size is a session-wide setting, so only one compaction can run at a time.
_compaction_lock = threading.Lock()


@dataclass(frozen=True)
class _FolderStats:
    name: str
    files: int
    size: int


def folder_sizes(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Return one row per `folder` of a table, with its file count (`files`) and total bytes (`size`).

    Only the file listing is read, not the file contents.
    """
    partition_by = table.spec.partition_by
    listing = table.spark.read.load(
        table.folder_paths(table.version(version).folders),
        "binaryFile",
        recursiveFileLookup=True,
    )
    folder = F.array_join(
        F.slice(F.split("path", "/"), -len(partition_by) - 2, len(partition_by) + 1),
        "/",
    )
    folder = F.when(folder.startswith("_write="), folder).otherwise(ADOPTED_FILES_GLOB)
    return listing.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("files"), F.sum("length").alias("size")
    )


def compact(table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small files to about the target size and return the number of rows rewritten.

    Folders whose files already average at least half the target are skipped, so the cost is proportional
    to the data appended since the last compaction. Each task reads several small files and writes one
    large file, without a shuffle or a sort. The new files replace the old ones in a single atomic commit
    at the end, so an interrupted run loses no data.
    """
    version = table.latest_version()
    snapshot = table.version(version)
    if not snapshot.folders:
        return 0
    small_file_folders: dict[Partition, list[_FolderStats]] = defaultdict(list)
    for folder in (
        _FolderStats(*row) for row in folder_sizes(table, version).collect()
    ):
        if folder.size / folder.files < target_file_bytes / 2:
            small_file_folders[parse_partition_values(folder.name)].append(folder)

    def get_target_file_count(folders: Sequence[_FolderStats]) -> int:
        return math.ceil(sum(folder.size for folder in folders) / target_file_bytes)

    def rewrite_folders(folders: Sequence[_FolderStats]) -> UncommittedWrite:
        df = table.read_contents(
            replace(snapshot, folders=[folder.name for folder in folders]),
            added_columns=True,
        )
        return table.draft(
            df.coalesce(get_target_file_count(folders)), as_arranged=True
        )

    to_compact = {
        partition: folders
        for partition, folders in small_file_folders.items()
        if get_target_file_count(folders) < sum(folder.files for folder in folders)
    }
    if not to_compact:
        return 0
    settings = {
        "spark.sql.files.maxPartitionBytes": math.ceil(
            target_file_bytes / _SPLITS_PER_FILE
        ),
        "spark.sql.files.openCostInBytes": 0,
        # Each task writes one table partition, but without a spare writer Spark would still buffer and sort by it.
        "spark.sql.maxConcurrentOutputFileWriters": 2,
    }
    with _compaction_lock, session_settings(table.spark, settings):
        writes = run_concurrently(
            table.spark,
            {
                key: partial(rewrite_folders, folders)
                for key, folders in to_compact.items()
            },
        )

    replaced_folders = {
        folder.name for folders in to_compact.values() for folder in folders
    }
    table.publish(
        list(writes.values()),
        based_on=version,
        replacing=replaced_folders,
        same_rows=True,
    )
    return sum(write.row_count for write in writes.values())
