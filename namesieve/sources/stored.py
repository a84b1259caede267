"""Atomic writes to plain Parquet directories and catalog tables.

Any process can read these tables without this library. New rows are staged first, so they can be
derived from the table itself, and an interrupted write preserves the existing rows. A commit writes
only new rows and affected files. Reads fail during the file swap rather than return partial data.
Superseded files are kept next to the table in ``_<name>.writes`` for a retention policy to remove.
Concurrent writers are not supported.
"""

import json
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, url_decode, xxhash64
from pyspark.sql.types import StructType

from namesieve.columns import KEY, MAPPING_SCHEMA
from namesieve.frames import create_small_df
from namesieve.settings import rows_per_file
from namesieve.sources.files import Folder
from namesieve.sources.schemas import (
    CATALOG_SCHEME,
    as_schema,
    conform_to_schema,
    require_columns,
)
from namesieve.workspace import new_scratch_path, write_bucketed

Transform = Callable[[DataFrame], DataFrame]

# Manifest of the files that a fully staged commit adds and supersedes. Exists until the swap ends.
_PENDING = "pending"

# Deliberately invalid Parquet, so reads of a catalog table fail while this file exists.
_INCOMPLETE_WRITE_MARKER = "unfinished-write.parquet"

# Compaction threshold and target size, as fractions of the maximum rows per file. The target leaves
# room for new keys, and output split across two or more files never falls below the threshold.
_SMALL, _FILLED = 0.3, 0.8


@dataclass(frozen=True)
class FileLayout:
    """The partitioning, bucketing and sort order of a table's files."""

    partition_by: Sequence[str] = ()
    n_buckets: int = 0
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def bucket_of(self, file_name: str) -> int:
        """Parse the bucket ID from a file name as Spark does, or return 0 if unbucketed."""
        return (
            int(re.fullmatch(r".*_(\d+)(\..*)?", file_name)[1]) if self.n_buckets else 0
        )


class StoredTable(ABC):
    """A table backed by one directory of Parquet files. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.spark = spark
        self.location = location
        self.schema = as_schema(schema)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table, valid until one of its files is superseded."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows without rewriting existing files. No-op if `label` is already committed."""
        if not self.finish()._has_change(label):
            self._exchange([], rows, label)

    def rewrite(
        self,
        row_filter: Transform,
        transform: Transform,
        n_added: int = 0,
        label: str | None = None,
    ) -> None:
        """Rewrite only the files with rows matching `row_filter`, transforming all their rows.

        `row_filter` must preserve its input columns. `n_added` is an approximate upper bound on
        the rows that `transform` adds. No-op if `label` is already committed.
        """
        if self.finish()._has_change(label):
            return
        file_names = sorted(self._files_with(row_filter))
        if file_names or n_added:
            existing_df = self._read_files(file_names)
            # Coalesce the output so that frequent small commits do not accumulate small files.
            n_files = math.ceil(
                (existing_df.count() + n_added) / rows_per_file(self.spark)
            )
            self._exchange(file_names, transform(existing_df).coalesce(n_files), label)

    def compact(self, sort_by: Sequence[str], whole: bool = False) -> int:
        """Compact small files, or all files if `whole` is set, and return the number superseded.

        Each output file holds one range of the `sort_by` columns or rows from one bucket, so later
        updates to adjacent keys touch few files. The data is unchanged. A small file with nothing
        to merge with is skipped.
        """
        if not self.finish().exists():
            return 0
        row_counts = self._files_with(lambda rows: rows)
        max_rows = rows_per_file(self.spark)
        (folder, layout), by_bucket = self._place(), defaultdict(list)
        for name in folder.names():
            is_data_file = (
                name in row_counts or name[0] not in "_." and (folder / name).is_file()
            )
            if is_data_file and (whole or row_counts.get(name, 0) < _SMALL * max_rows):
                by_bucket[layout.bucket_of(name)].append(name)
        file_names = [
            name
            for files in by_bucket.values()
            if whole or len(files) > 1
            for name in files
        ]
        if file_names:
            rows = self._read_files(file_names)
            n_files = math.ceil(
                sum(row_counts.get(name, 0) for name in file_names)
                / (_FILLED * max_rows)
            )
            compacted_df = (
                rows
                if layout.n_buckets
                else _partition_by_range(rows, sort_by, max(n_files, 1))
            )
            self._exchange(file_names, compacted_df, None)
        return len(file_names)

    def finish(self) -> Self:
        """Commit any fully staged write, including one left by an interrupted run."""
        folder = self._place()[0]
        work_dir = self._work_folder(folder)
        if (work_dir / _PENDING).exists():
            manifest = json.loads((work_dir / _PENDING).read_text())
            staged = work_dir / manifest["staged"]
            with self._closed(folder, staged) as table_dir:
                _move_files(
                    table_dir,
                    manifest["superseded"],
                    work_dir / f"old-{uuid.uuid4().hex}",
                )
                _move_files(staged, staged.names(), table_dir)
            (work_dir / _PENDING).rename(work_dir / f"done-{manifest['label']}")
        return self

    @abstractmethod
    def _place(self) -> tuple[Folder, FileLayout]:
        """Return the table's data directory and file layout."""

    @abstractmethod
    def _closed(self, folder: Folder, staged: Folder) -> AbstractContextManager[Folder]:
        """Yield the data directory, making reads fail until the context exits successfully."""

    def _work_folder(self, folder: Folder) -> Folder:
        return folder / ".." / f"_{folder.name}.writes"

    def _has_change(self, label: str | None) -> bool:
        return (
            bool(label)
            and (self._work_folder(self._place()[0]) / f"done-{label}").exists()
        )

    def _files_with(self, row_filter: Transform) -> dict[str, int]:
        """Map each data file with rows matching `row_filter` to its matching row count."""
        row_counts = self._count_by_file(row_filter)
        folder = self._place()[0]
        if (
            not row_counts
            or not folder.is_file()
            and row_counts.keys() <= set(folder.names())
        ):
            return row_counts
        # An external writer left a single file or subdirectories; rewrite in the expected layout.
        self.replace(self.read())
        return self._count_by_file(row_filter)

    def _count_by_file(self, row_filter: Transform) -> dict[str, int]:
        if not self.exists():
            return {}
        file_name = url_decode(
            F.replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        rows = row_filter(self.read().withColumn("_file", file_name))
        return dict(rows.groupBy("_file").count().collect())

    def _read_files(self, file_names: Sequence[str]) -> DataFrame:
        folder = self._place()[0]
        paths = [(folder / name).pattern for name in file_names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _exchange(
        self, superseded: list[str], rows: DataFrame, label: str | None
    ) -> None:
        folder, layout = self._place()
        work_dir = self._work_folder(folder)
        label = label or uuid.uuid4().hex
        staged = work_dir / f"staged-{uuid.uuid4().hex}"
        write_aside(conform_to_schema(rows, self.schema), staged, layout)
        manifest = {"staged": staged.name, "superseded": superseded, "label": label}
        (staged / f"_{_PENDING}").write_text(json.dumps(manifest))
        (staged / f"_{_PENDING}").rename(work_dir / _PENDING)
        self.finish()


class ParquetTable(StoredTable):
    """A plain Parquet directory. Tables partitioned by `parts` do not support `rewrite`.

    Commits require atomic directory renames, as on HDFS. The directory is briefly absent during a
    commit, so a reader gets the old rows, the new rows or an error.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, *parts: str
    ):
        super().__init__(spark, str(path), schema)
        self._folder = Folder(spark, path)
        self._layout = FileLayout(parts)
        self._work = self._work_folder(self._folder)
        self._next = self._work / "next"

    def exists(self) -> bool:
        return self._folder.exists() or self._next.exists()

    def read(self) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self.schema)
        if not self._folder.exists():
            raise RuntimeError(
                f"a write to {self.location} is unfinished; run its job again"
            )
        reader = self.spark.read
        reader = reader.schema(self.schema) if self._layout.partition_by else reader
        return require_columns(
            reader.parquet(self.location), self.location, self.schema
        )

    def replace(self, rows: DataFrame) -> None:
        staged = self.finish()._work / f"staged-{uuid.uuid4().hex}"
        write_aside(conform_to_schema(rows, self.schema), staged, self._layout)
        staged.rename(self._next)
        self.finish()

    def finish(self) -> Self:
        if super().finish()._next.exists():
            if self._folder.exists():
                self._folder.rename(self._work / f"old-{uuid.uuid4().hex}")
            self._next.rename(self._folder)
        return self

    def _place(self) -> tuple[Folder, FileLayout]:
        return self._folder, self._layout

    @contextmanager
    def _closed(self, folder: Folder, staged: Folder) -> Iterator[Folder]:
        if folder.is_file():
            self._next.create()
            folder.rename(self._next / "part-first.parquet")
        elif folder.exists():
            folder.rename(self._next)
        self._next.create()
        yield self._next
        self._next.rename(folder)


class CatalogTable(StoredTable):
    """An unpartitioned, optionally bucketed Parquet table in the session catalog.

    Commits do not rename directories, so object stores are supported. An overwrite points the table
    at a new ``rows-*`` directory, superseding all previous ones.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str):
        super().__init__(spark, CATALOG_SCHEME + name, schema)
        self._name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._name)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self.schema)
        return require_columns(self.spark.table(self._name), self.location, self.schema)

    def replace(self, rows: DataFrame) -> None:
        folder, layout = self.finish()._place()
        target = self._work_folder(folder) / f"rows-{uuid.uuid4().hex}"
        write_aside(conform_to_schema(rows, self.schema), target, layout)
        self._sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", str(target))

    def finish(self) -> Self:
        return super().finish() if self.exists() else self

    def _place(self) -> tuple[Folder, FileLayout]:
        if not self.exists():
            self.spark.catalog.createTable(
                self._name, source="parquet", schema=self.schema
            )
        require_columns(self.spark.table(self._name), self.location, self.schema)
        metadata = {
            row[0]: row[1]
            for row in self._sql("DESCRIBE EXTENDED IDENTIFIER(?)").collect()
        }
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in metadata
        ):
            raise ValueError(f"{self.location} is not an unpartitioned Parquet table")
        column_specs = (
            metadata.get(f"{kind} Columns", "") for kind in ("Bucket", "Sort")
        )
        columns = (re.findall("`(.+?)`", spec) for spec in column_specs)
        layout = FileLayout((), int(metadata.get("Num Buckets", 0)), *columns)
        return Folder(self.spark, metadata["Location"]), layout

    def _work_folder(self, folder: Folder) -> Folder:
        return (
            folder / ".."
            if folder.name.startswith("rows-")
            else super()._work_folder(folder)
        )

    @contextmanager
    def _closed(self, folder: Folder, staged: Folder) -> Iterator[Folder]:
        # Use a marker file: if the directory were moved, Spark would read the table as empty.
        if not (folder / _INCOMPLETE_WRITE_MARKER).exists():
            (staged / "_barrier").write_text(
                "A write is unfinished; run its job again.\n"
            )
            (staged / "_barrier").rename(folder / _INCOMPLETE_WRITE_MARKER)
        yield folder
        (folder / _INCOMPLETE_WRITE_MARKER).rename(
            staged / f"_barrier-{uuid.uuid4().hex}"
        )
        self.spark.catalog.refreshTable(self._name)

    def _sql(self, statement: str, *params: str) -> DataFrame:
        return self.spark.sql(statement, [self._name, *params])


def write_aside(rows: DataFrame, folder: Folder, layout: FileLayout) -> None:
    """Write size-limited files to a new staging directory that is not yet visible to readers."""
    spark = rows.sparkSession
    if layout.n_buckets:
        rows = _partition_by_bucket(rows, layout.n_buckets, layout.bucket_by)
    writer = rows.write.option("maxRecordsPerFile", rows_per_file(spark))
    if layout.sort_by:
        writer = writer.sortBy(*layout.sort_by)
    if layout.n_buckets:
        write_bucketed(
            spark, writer.bucketBy(layout.n_buckets, *layout.bucket_by), str(folder)
        )
    else:
        writer.parquet(str(folder), partitionBy=list(layout.partition_by) or None)


def open_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> StoredTable:
    """Open a Parquet path or ``catalog:database.table``. The caller must be its only writer."""
    if str(location).startswith(CATALOG_SCHEME):
        return CatalogTable(
            spark, location.removeprefix(CATALOG_SCHEME), schema
        ).finish()
    return ParquetTable(spark, location, schema).finish()


def mapping_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the mapping table at any location supported by `open_table`."""
    return open_table(spark, location, MAPPING_SCHEMA)


def bucketed_copy(
    mapping: DataFrame, name: str, n_buckets: int, path: str | None = None
) -> StoredTable:
    """Copy the mapping to a new catalog table bucketed by key, in the warehouse or at `path`.

    Later writes preserve the bucketing, so finding pending or erased keys, or any other join on
    the key, does not shuffle the mapping.
    """
    spark = mapping.sparkSession
    rows = _partition_by_bucket(
        conform_to_schema(mapping, as_schema(MAPPING_SCHEMA)), n_buckets, [KEY]
    )
    writer = rows.write.bucketBy(n_buckets, KEY).sortBy(KEY)
    writer = writer.option("path", path) if path else writer
    writer.saveAsTable(name, "parquet", maxRecordsPerFile=rows_per_file(spark))
    return mapping_table(spark, CATALOG_SCHEME + name)


def create_working_copy(mapping: DataFrame) -> StoredTable:
    """Copy the mapping to a table in the shared scratch directory, for dry runs."""
    table = mapping_table(
        mapping.sparkSession, new_scratch_path(mapping.sparkSession, "mapping")
    )
    table.replace(mapping)
    return table


def publish(rows: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write rows to `location`, or to a new scratch table by default, and read them back."""
    spark = rows.sparkSession
    table = open_table(spark, location or new_scratch_path(spark, name), rows.schema)
    table.replace(rows)
    return table.read()


def _partition_by_bucket(
    rows: DataFrame, n_buckets: int, columns: Sequence[str]
) -> DataFrame:
    """Repartition to one task per bucket. Adaptive query execution splits skewed buckets."""
    return rows.hint("rebalance", n_buckets, *map(col, columns))


def _partition_by_range(
    scan_df: DataFrame, sort_by: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition and sort a file scan, breaking ties by source position to split hot keys."""
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    partitioned_df = scan_df.withColumn("_place", tiebreaker).repartitionByRange(
        n_partitions, *sort_by, "_place"
    )
    return partitioned_df.drop("_place").sortWithinPartitions(*sort_by)


def _move_files(source: Folder, names: Sequence[str], target: Folder) -> None:
    """Move the named data files, skipping any already moved by an earlier attempt."""
    if names:
        target.create()
    for name in names:
        if "=" in name and not (source / name).is_file():
            _move_files(source / name, (source / name).names(), target / name)
        elif (
            name[0] not in "_."
            and (source / name).exists()
            and not (target / name).exists()
        ):
            (source / name).rename(target / name)
