"""Exact deduplication by Grace hashing.

Records are partitioned into buckets by content hash, and each bucket is loaded into an
open-addressing hash table that compares full contents. Records that overflow a bucket's table
spill to the shared directory and are repartitioned with a different hash until every bucket fits.
Hashes are only used to route records, so a collision never makes two texts duplicates.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.llm.arrays import slice_batches
from pricewright.llm.frames import get_shuffle_partitions
from pricewright.session import Scratch, materialize

TABLE_BYTES = 64 << 20
_ENTRY_BYTES = 200
_ROWS_PER_BATCH = 1_000

# A leader record holds the `content` and number of `copies` of a text; its duplicates reference it
# through `leader`. Once a leader is resolved, its `content` is cleared and `first` is set to the
# first record in the bucket with the same content.
_RECORD_SCHEMA = (
    "record bigint, leader bigint, copies bigint, hash bigint, content binary, first bigint, "
    "text_sha256 string"
)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[bytes], bytes] = bytes.lower,
    table_bytes: int = TABLE_BYTES,
    hasher: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if their UTF-8 bytes match after ``normalise``, which by default
    lower-cases ASCII letters. Exactly one row per group is ``kept``: the one with the largest id,
    or one of them on a tie. Null ids sort lowest, and null text is treated as empty. A text larger
    than ``table_bytes`` gets its own hash table. Empty input gives an empty result, and other
    columns are ignored.

    To limit skew, each task deduplicates its own partition first. Even a text that makes up a third
    of the corpus is shuffled once per task, and only ids are shuffled for its duplicates.
    """
    spark = docs.sparkSession
    content = coalesce(col(text_column).cast("binary"), lit(b"")).alias("content")
    texts = docs.select(col(id_column).alias("id"), content)
    schema = StructType.fromDDL(_RECORD_SCHEMA).add("id", texts.schema["id"].dataType)
    options = {"schema": to_arrow_schema(schema), "table_bytes": table_bytes}

    # Sort so that record ids and leaders are deterministic across task retries.
    indexed = texts.sortWithinPartitions(desc("id"), "content").withColumn(
        "record", monotonically_increasing_id()
    )
    local_dedup = partial(
        _deduplicate_partition, normalise=normalise, hasher=hasher, **options
    )
    pending = indexed.mapInArrow(local_dedup, schema)
    pending_bytes = _estimate_table_bytes(texts)
    resolved = []

    with Scratch(spark) as scratch:
        for level in count():
            num_buckets = max(
                get_shuffle_partitions(spark), 2 * pending_bytes // table_bytes
            )
            bucket_key = xxhash64(lit(level), coalesce("hash", "record"))
            spill = scratch.keep(
                pending.repartition(num_buckets, bucket_key).mapInArrow(
                    partial(_deduplicate_bucket, **options), schema
                )
            )
            resolved.append(
                spill.where("leader IS NOT NULL OR first IS NOT NULL").drop("content")
            )
            pending = spill.where("content IS NOT NULL")
            if not (pending_bytes := _estimate_table_bytes(pending)):
                break
        results = _build_dedup_results(reduce(DataFrame.unionByName, resolved))
        return materialize(results).withColumnRenamed("id", id_column)


@dataclass
class Entry:
    hash: int
    content: bytes
    record: int
    id: object
    copies: int = 1


class ContentHashTable:
    """A size-bounded, open-addressing hash table of distinct contents, with linear probing."""

    def __init__(self, max_bytes: int) -> None:
        self.entries: list[Entry] = []
        self._slots: list[Entry | None] = [None] * 16
        self._free_bytes = max_bytes

    @property
    def is_full(self) -> bool:
        return self._free_bytes <= 0

    def find(self, content_hash: int, content: bytes) -> Entry | None:
        return self._slots[self._probe(content_hash, content)]

    def add(self, entry: Entry) -> Entry:
        self.entries.append(entry)
        self._free_bytes -= len(entry.content) + _ENTRY_BYTES
        to_insert = [entry]
        if 2 * len(self.entries) > len(self._slots):
            self._slots, to_insert = [None] * (4 * len(self._slots)), self.entries
        for item in to_insert:
            self._slots[self._probe(item.hash, item.content)] = item
        return entry

    def _probe(self, content_hash: int, content: bytes) -> int:
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) and (entry.hash, entry.content) != (
            content_hash,
            content,
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def _estimate_table_bytes(records: DataFrame) -> int:
    return (
        records.agg(F.sum(length("content").cast("bigint") + _ENTRY_BYTES)).first()[0]
        or 0
    )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
    normalise: Callable[[bytes], bytes],
    hasher: Callable[[bytes], int],
    schema: pa.Schema,
    table_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, using each content's first record (the largest id) as its leader."""

    def iter_records() -> Iterator[dict]:
        table = ContentHashTable(table_bytes)
        for batch in slice_batches(batches, "content"):
            for row in batch.to_pylist():
                content = normalise(row.pop("content"))
                content_hash = hasher(content) % 2**63
                if leader := table.find(content_hash, content):
                    leader.copies += 1
                    yield row | {"leader": leader.record}
                    continue
                if table.is_full:
                    yield from map(vars, table.entries)
                    table = ContentHashTable(table_bytes)
                table.add(Entry(content_hash, content, row["record"], row["id"]))
        yield from map(vars, table.entries)

    for rows in batched(iter_records(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _deduplicate_bucket(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve records whose content fits in the hash table; pass all others through unchanged."""
    table = ContentHashTable(table_bytes)
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).cast(schema)
        for chunk in slice_batches(
            [batch.filter(batch["content"].is_valid())], "content"
        ):
            rows = chunk.to_pylist()
            for row in rows:
                entry = table.find(row["hash"], row["content"])
                if not entry and not table.is_full:
                    entry = table.add(
                        Entry(row["hash"], row["content"], row["record"], row["id"])
                    )
                if entry:
                    digest = hashlib.sha256(row["content"]).hexdigest()
                    row.update(content=None, first=entry.record, text_sha256=digest)
            yield pa.RecordBatch.from_pylist(rows, schema)


def _build_dedup_results(records: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("first")
    leaders = records.where("first IS NOT NULL").select(
        "record",
        "id",
        F.max("id").over(group_window).alias("keep_id"),
        F.sum("copies").over(group_window).alias("group_size"),
        (row_number().over(group_window.orderBy(desc("id"), "record")) == 1).alias(
            "kept"
        ),
        "text_sha256",
    )
    duplicates = (
        records.where("leader IS NOT NULL")
        .select("id", col("leader").alias("record"), lit(False).alias("kept"))
        .join(leaders.drop("id", "kept"), "record")
    )
    return leaders.unionByName(duplicates).drop("record")
