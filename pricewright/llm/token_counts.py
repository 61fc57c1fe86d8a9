"""Per-document token counts for flat token files that have no index.

Each file is split into blocks, which tasks scan for the end-of-document token id. A prefix scan
over per-block summaries then gives each block the number of preceding documents and the offset
where the last one ended, so a document may span any number of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from pricewright.llm.arrays import to_list_array
from pricewright.llm.encoding import open_file
from pricewright.llm.frames import get_shuffle_partitions
from pricewright.session import materialize

BLOCK_TOKENS = 4 << 20
_BLOCKS_PER_TASK = 64


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list each matching file's ``path`` and ``length`` in bytes without reading it."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(directory)
        .select("path", "length")
    )


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files listed by `list_token_files`.

    Each row has the file ``path``, the document's ``position`` in that file, its ``start`` token
    offset, ``n_tokens`` excluding the end id, and a ``terminated`` flag. Consecutive end ids
    delimit an empty document. Tokens after a file's last end id form an unterminated document, and
    trailing bytes too short for a token id are ignored. Empty files, null paths or lengths, and
    empty input produce no rows. Files are deduplicated by path. Other columns are ignored.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    sizes_df = files_df.groupBy("path").agg(
        expr(f"max(length) DIV {bytes_per_token}").alias("file_tokens")
    )
    blocks_df = sizes_df.filter("path IS NOT NULL AND file_tokens > 0").selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS block_start"
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["block_start"]
                count = min(block_tokens, block["file_tokens"] - start)
                with open_file(block["path"]) as file:
                    ids = np.frombuffer(
                        file.read_at(count * bytes_per_token, start * bytes_per_token),
                        dtype,
                        count,
                    )
                ends = start + np.flatnonzero(ids == end_id)
                yield batch.slice(row_idx, 1).append_column(
                    "ends", to_list_array(ends, [0, len(ends)])
                )

    num_partitions = max(
        get_shuffle_partitions(files_df.sparkSession),
        blocks_df.count() // _BLOCKS_PER_TASK,
    )
    scanned_df = blocks_df.repartition(
        num_partitions, "path", "block_start"
    ).mapInArrow(
        find_document_ends,
        "path string, file_tokens bigint, block_start bigint, ends array<bigint>",
    )
    summary_cols = {
        "documents": size("ends"),
        "last_end": try_element_at("ends", lit(-1)),
    }
    return _merge_block_boundaries(
        materialize(scanned_df.withColumns(summary_cols)), block_tokens
    )


def _merge_block_boundaries(blocks_df: DataFrame, block_tokens: int) -> DataFrame:
    preceding_window = Window.partitionBy("path").orderBy("block_start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_df = blocks_df.select(
        "path",
        "block_start",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    # Use the end of the file as the boundary of an unterminated final document.
    is_last_block = col("block_start") + block_tokens >= col("file_tokens")
    has_tail = is_last_block & (
        coalesce("last_end", "end_before") < col("file_tokens") - 1
    )
    ends = when(has_tail, array_append("ends", col("file_tokens"))).otherwise(
        col("ends")
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    boundaries = arrays_zip(previous_ends.alias("previous"), col("ends").alias("own"))
    return (
        blocks_df.join(prefix_df, ["path", "block_start"])
        .withColumn("ends", ends)
        .select(
            "path",
            "file_tokens",
            "documents_before",
            posexplode(boundaries).alias("turn", "at"),
        )
        .selectExpr(
            "path",
            "documents_before + turn AS position",
            "at.previous + 1 AS start",
            "at.own - at.previous - 1 AS n_tokens",
            "at.own < file_tokens AS terminated",
        )
    )
