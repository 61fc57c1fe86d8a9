"""File I/O for the bulletin landing and archive directories.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, but the
ledger must account for every file. Tasks therefore list, read and move files through Arrow's
file systems, which accept local paths and ``hdfs://``, ``s3://`` and ``gs://`` URIs.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from time import sleep

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pricewright.session import Scratch
from pricewright.sources.paths import SharedPath, resolve_arrow_path

# Bulletins are top-level files in the landing directory with a lowercase .xls extension.
IS_BULLETIN = "endswith(file_name, '.xls') AND NOT contains(file_name, '/')"

LISTING_SCHEMA = "file_name string, modified_at timestamp, size_bytes bigint"

FILES_PER_TASK = 500
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 32
_READ_BACKOFF_SECONDS = (0, 0.2, 1)


@dataclass(frozen=True)
class Folder:
    """A directory accessible to all executors. Files are identified by their relative path."""

    location: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Create a folder, resolving a relative or schemeless path the way Spark does."""
        return cls(SharedPath(spark, path).qualified())

    def list_files(self, spark: SparkSession, recursive: bool = False) -> DataFrame:
        """Return file metadata as `LISTING_SCHEMA` rows. Each evaluation lists the files again."""

        def list_directory(
            trigger: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Drain the iterator: Spark discards a Python worker that leaves input unread.
            list(trigger)
            filesystem, root = resolve_arrow_path(self.location)
            entries = filesystem.get_file_info(fs.FileSelector(root, True, recursive))
            for files in batched(
                (info for info in entries if info.is_file), _NAMES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "file_name": [
                            posixpath.relpath(info.path, root) for info in files
                        ],
                        "modified_at": [info.mtime for info in files],
                        "size_bytes": [info.size for info in files],
                    }
                )

        return spark.range(1, numPartitions=1).mapInArrow(
            list_directory, LISTING_SCHEMA
        )

    def read_bulletins(self, spark: SparkSession) -> DataFrame:
        """Return the `LISTING_SCHEMA` columns and ``content`` of each bulletin in the directory."""
        listing_df = self.list_files(spark).filter(IS_BULLETIN)
        listing_df, metrics = Scratch(spark).keep_and_measure(
            listing_df, files="count(*)"
        )
        return self.read(repartition_files(listing_df, metrics["files"]))

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add the ``content`` of each ``file_name``, or a ``read_error`` after any retries fail."""

        def add_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(self.location)
            for batch in batches:
                for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                    chunk = batch.slice(start, _FILES_PER_BATCH)
                    paths = [
                        f"{root}/{name}" for name in chunk["file_name"].to_pylist()
                    ]
                    contents, errors = zip(
                        *(_read_file(filesystem, path) for path in paths)
                    )
                    chunk = chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield chunk.append_column(
                        "read_error", pa.array(errors, pa.string())
                    )

        schema = f"{files_df.schema.toDDL()}, content binary, read_error string"
        return files_df.mapInArrow(add_content, schema)

    def write(self, files_df: DataFrame) -> None:
        """Write each row's ``content`` to its ``file_name``; null content creates an empty file."""

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(self.location)
            created_dirs = set()
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    if {"", ".", ".."} & set(name.split("/")):
                        raise ValueError(f"{name!r} is not a path below the folder.")
                    if (
                        parent := posixpath.dirname(f"{root}/{name}")
                    ) not in created_dirs:
                        filesystem.create_dir(parent)
                        created_dirs.add(parent)
                    with filesystem.open_output_stream(
                        f"{root}/{name}", compression=None
                    ) as stream:
                        stream.write(content.as_py() or b"")
                yield batch.select(["file_name"])

        written_df = files_df.select("file_name", "content").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()

    def move(self, files_df: DataFrame, target: "Folder") -> int:
        """Move each ``file_name`` to ``target`` and return the number of failed moves.

        An already moved file counts as a success, so task retries are safe. Existing files in
        ``target`` are never overwritten; on a name conflict the source file is left in place.
        """

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (filesystem, root), (_, target_root) = resolve_arrow_path(
                self.location
            ), resolve_arrow_path(target.location)
            names = (
                name for batch in batches for name in batch["file_name"].to_pylist()
            )
            results = (
                _move_file(filesystem, f"{root}/{name}", f"{target_root}/{name}")
                for name in names
            )
            yield pa.record_batch({"failures": [sum(not moved for moved in results)]})

        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        names_df = files_df.select("file_name").repartition(parallelism, "file_name")
        failure_counts_df = names_df.mapInArrow(move_files, "failures bigint")
        return sum(row.failures for row in failure_counts_df.collect())


def repartition_files(df: DataFrame, file_count: int) -> DataFrame:
    """Repartition a listing by file count, since its own size does not reflect the workload."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(parallelism, file_count), file_count // FILES_PER_TASK, 1), "file_name"
    )


def _read_file(filesystem: fs.FileSystem, path: str) -> tuple[bytes | None, str | None]:
    for delay in _READ_BACKOFF_SECONDS:
        sleep(delay)
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read(), None
        except FileNotFoundError:
            return None, "The file is no longer in the landing folder."
        except OSError as error:
            last_error = error
    return None, f"The file could not be read: {last_error}"


def _move_file(filesystem: fs.FileSystem, source: str, destination: str) -> bool:
    try:
        if filesystem.get_file_info(destination).type != fs.FileType.NotFound:
            return filesystem.get_file_info(source).type == fs.FileType.NotFound
        filesystem.create_dir(posixpath.dirname(destination))
        filesystem.move(source, destination)
    except OSError:
        return False
    return True
