"""Token ids in raw shard files, with a minimal perfect hash index for lookup by document key.

A store is a directory containing:

- ``shard-*.bin``: raw little-endian token ids, sorted by ascending document id;
- ``index/part-*.npz``: one hash partition of the index, holding a perfect hash function whose
  slots each store a key's 64-bit fingerprint and the location of its token ids;
- ``documents/``: the keys as Parquet, since the index does not store them;
- ``manifest.json``: format metadata. It is written last, so only a complete store can be opened.

A key is a document id plus a ``copy`` number, which is 0 unless the id is duplicated.
"""

import io
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from pricewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    slice_bounds,
)
from pricewright.llm.encoding import (
    TokenizerConfig,
    to_binary_array,
    new_file,
    open_file,
    shard_name,
    write_shards,
)
from pricewright.llm.frames import get_shuffle_partitions, text_or_empty
from pricewright.llm.perfect_hash import PerfectHash, build_perfect_hash
from pricewright.operators.keyed import join_lookup
from pricewright.operators.series import Series, apply_series_functions, position
from pricewright.session import Scratch
from pricewright.sources.paths import SharedPath

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("start", "<u8"), ("offset", "<u8")]
    + [("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("start", "n_tokens", "shard", "offset")

# The seed used by Spark's xxhash64, and the salt hashed before a key to derive its fingerprint.
_SPARK_SEED = 42
_FINGERPRINT_SALT = "fingerprint"
_IDS_PER_READ = 1 << 18
# Shards are range-partitioned by document id and a text prefix of this many bytes.
_BORDER_BYTES = 32


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store, as described by its manifest."""

    location: str
    dtype: str
    end_id: int
    index_parts: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open the store at a local path or fully qualified URI."""
        with open_file(f"{location}/manifest.json") as manifest:
            return cls(location, **json.loads(manifest.read()))

    def get(self, document_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return one document's token ids without using Spark, or None if the key is not found.

        A lookup reads one index partition and one shard range, regardless of the store's size.
        """
        key = (f"{copy}" if document_id is None else f"{copy}:{document_id}").encode()
        salted_seed = xxhash.xxh64_intdigest(_FINGERPRINT_SALT.encode(), _SPARK_SEED)
        hash_halves = [
            [xxhash.xxh64_intdigest(key, seed)] for seed in (_SPARK_SEED, salted_seed)
        ]
        hashes, fingerprints = np.array(hash_halves, np.uint64)
        index_part = self._index_part(int(hashes.view(np.int64)[0]) % self.index_parts)
        matched_indices, slots = _probe(*index_part, hashes, fingerprints)
        if not len(matched_indices):
            return None
        return self._read(int(slots["shard"][0]), slots["offset"], slots["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.location}/documents")

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each (``id``, ``copy``) key in the index, dropping keys that are not found.

        ``start`` is the document's global token offset, and ``offset`` is its token offset within
        its ``shard``. ``n_tokens`` includes the end id.
        """

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part_id = index_part = None
            for batch in batches:
                for start, end in pairwise(run_offsets(batch["part"].to_numpy())):
                    rows = batch.slice(start, end - start)
                    if part_id != rows["part"][0].as_py():
                        part_id = rows["part"][0].as_py()
                        index_part = self._index_part(part_id)
                    matched_indices, slots = _probe(
                        *index_part, *_key_hash_halves(rows)
                    )
                    location_cols = [
                        slots[name].astype(np.int64) for name in _LOCATION_COLUMNS
                    ]
                    key_cols = rows.select(["id", "copy"]).take(matched_indices).columns
                    yield pa.record_batch(
                        [*key_cols, *location_cols], ["id", "copy", *_LOCATION_COLUMNS]
                    )

        keys_df = keys_df.select("id", "copy")
        schema = ", ".join(
            [keys_df.schema.toDDL(), *(f"{name} bigint" for name in _LOCATION_COLUMNS)]
        )
        partitioned_df = _with_hashes(keys_df, self.index_parts).hint(
            "rebalance", "part"
        )
        return partitioned_df.sortWithinPartitions("part").mapInArrow(
            probe_index, schema
        )

    def fetch(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Like `locate`, but also read each document's ``token_ids`` from the shards.

        The ids are returned as an array or, if ``packed``, as little-endian uint32 bytes.
        """

        def read_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
                    shard_rows = batch.slice(start, end - start)
                    sizes = shard_rows["n_tokens"].to_numpy()
                    shard = batch["shard"][start].as_py()
                    for lo, hi in slice_bounds(sizes, 4 * _IDS_PER_READ):
                        rows = shard_rows.slice(lo, hi - lo)
                        lengths = sizes[lo:hi]
                        ids = self._read(
                            shard, rows["offset"].to_numpy(), lengths
                        ).astype("<u4")
                        if packed:
                            yield rows.append_column(
                                "token_ids", to_binary_array(ids, lengths)
                            )
                        else:
                            id_lists = to_list_array(
                                ids.view(np.int32), lengths_to_offsets(lengths)
                            )
                            yield rows.append_column("token_ids", id_lists)

        locations_df = self.locate(keys_df)
        schema = f"{locations_df.schema.toDDL()}, token_ids {'binary' if packed else 'array<int>'}"
        # Location rows are small but expand to many token ids, so AQE must not coalesce partitions.
        num_partitions = get_shuffle_partitions(keys_df.sparkSession)
        ranges_df = locations_df.repartition(
            num_partitions, "shard", expr(f"offset DIV {_IDS_PER_READ}")
        )
        return ranges_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_token_ids, schema
        )

    def _index_part(self, part_id: int) -> tuple[PerfectHash, np.ndarray]:
        with open_file(_index_file_path(self.location, part_id)) as file:
            arrays = np.load(io.BytesIO(file.read()))
        return (
            PerfectHash(*(arrays[name] for name in PerfectHash._fields)),
            arrays["slots"],
        )

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read documents from a shard, issuing one request per contiguous range."""
        itemsize = np.dtype(self.dtype).itemsize
        offsets, bounds = offsets.astype(np.int64), lengths_to_offsets(lengths)
        with open_file(f"{self.location}/{shard_name(shard)}") as file:
            chunks = [
                file.read_at(
                    int(bounds[end] - bounds[start]) * itemsize,
                    int(offsets[start]) * itemsize,
                )
                for start, end in pairwise(run_offsets(offsets - bounds[:-1]))
            ]
        if sum(map(len, chunks)) != bounds[-1] * itemsize:
            raise OSError(
                f"{shard_name(shard)} in {self.location} is shorter than its index says."
            )
        return np.frombuffer(b"".join(chunks), self.dtype)


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_text_bytes: int = 128 << 20,
    keys_per_part: int = 50_000,
) -> TokenStore:
    """Tokenize each text in full, append the end id, and write a new store at ``path``.

    Document ids are integers or strings, and nulls sort first. A null or empty text is stored as
    just the end id. Every row is written: rows with the same id are sorted by text and numbered as
    copies 0, 1 and so on, and can span shards if they are numerous and their text prefixes differ.
    Empty input produces an empty store, and other columns are ignored. Raises `FileExistsError` if
    the path already exists.
    """
    spark = docs_df.sparkSession
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"{path} exists already.")
    location = SharedPath(spark, path).qualified()
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    num_rows, total_bytes = texts_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    min_shards = max(min(spark.sparkContext.defaultParallelism, num_rows), 1)
    num_shards = max(min_shards, math.ceil((total_bytes or 0) / shard_text_bytes))
    num_parts = max(
        min(get_shuffle_partitions(spark), num_rows),
        math.ceil(num_rows / keys_per_part),
        1,
    )

    with Scratch(spark) as scratch:
        text_prefix = substring(col("text").cast("binary"), 1, _BORDER_BYTES)
        sorted_df = texts_df.repartitionByRange(
            num_shards, "id", text_prefix
        ).sortWithinPartitions("id", "text")
        sorted_df = sorted_df.withColumn("text", text_or_empty("text"))
        written_df = scratch.keep(write_shards(sorted_df, location, tokenizer_config))
        locations_df = scratch.keep(_with_copies_and_starts(written_df))
        locations_df.select("id", "copy").write.parquet(f"{location}/documents")
        num_tokens = _write_index(
            _with_hashes(locations_df, num_parts), location, num_parts
        )

    manifest = {
        "dtype": tokenizer_config.dtype,
        "end_id": tokenizer_config.end_id,
        "index_parts": num_parts,
    }
    with new_file(f"{location}/manifest.json") as file:
        file.write(
            json.dumps(
                manifest | {"documents": num_rows, "tokens": num_tokens}
            ).encode()
        )
    return TokenStore.open(location)


def _with_copies_and_starts(written_df: DataFrame) -> DataFrame:
    sizes_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    id_series = Series(keys=("key",), order=("position",), block="shard")
    copies_df = apply_series_functions(
        written_df.withColumn("key", struct("id")), id_series, copy=position()
    )
    return join_lookup(
        copies_df, sizes_df.select("shard", shard_start.alias("before")), ["shard"]
    ).withColumns(
        {"copy": col("copy").cast("int"), "start": col("before") + col("offset")}
    )


def _with_hashes(keys_df: DataFrame, num_parts: int) -> DataFrame:
    key = concat_ws(":", col("copy").cast("string"), col("id").cast("string"))
    return keys_df.withColumns(
        {
            "hash": xxhash64(key),
            "fingerprint": xxhash64(lit(_FINGERPRINT_SALT), key),
            "part": pmod(xxhash64(key), lit(num_parts)),
        }
    )


def _write_index(locations_df: DataFrame, location: str, num_parts: int) -> int:
    """Write every index partition, including empty ones, and return the total token count."""

    def write_part(group_df_rows: pa.Table, rows: pa.Table) -> pa.Table:
        hashes, fingerprints = _key_hash_halves(rows)
        perfect_hash = build_perfect_hash(hashes, fingerprints)
        slots = np.zeros(rows.num_rows, SLOT_DTYPE)
        slot_indices = perfect_hash.slots(hashes, fingerprints)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_COLUMNS:
            slots[name][slot_indices] = rows[name].to_numpy()
        archive = io.BytesIO()
        np.savez(archive, slots=slots, **perfect_hash._asdict())
        with new_file(
            _index_file_path(location, group_df_rows["part"][0].as_py())
        ) as file:
            file.write(archive.getvalue())
        return pa.table({"tokens": [int(slots["n_tokens"].sum())]})

    all_parts = locations_df.sparkSession.range(num_parts).toDF("part").groupBy("part")
    entries_by_part = locations_df.select(
        "part", "hash", "fingerprint", *_LOCATION_COLUMNS
    ).groupBy("part")
    token_counts_df = all_parts.cogroup(entries_by_part).applyInArrow(
        write_part, "tokens bigint"
    )
    return token_counts_df.agg(F.sum("tokens")).first()[0]


def _index_file_path(location: str, part_id: int) -> str:
    return f"{location}/index/part-{part_id:06d}.npz"


def _key_hash_halves(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [rows[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")]


def _probe(
    perfect_hash: PerfectHash,
    slots: np.ndarray,
    hashes: np.ndarray,
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and slots of matching keys, using fingerprints to reject false positives."""
    slot_indices = perfect_hash.slots(hashes, fingerprints)
    matches = np.flatnonzero(slot_indices >= 0)
    matches = matches[
        slots["fingerprint"][slot_indices[matches]] == fingerprints[matches]
    ]
    return matches, slots[slot_indices[matches]]
