"""Tokenize texts and write the token ids to flat binary files."""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricewright.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
)
from pricewright.sources.paths import SharedPath, resolve_arrow_path

_WORDWISE_SLICE_BYTES = 8 << 20
_WORD_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1_000

EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file for the ``tokenizers`` library, and the end-of-document token id.

    Set ``wordwise`` only if the tokenizer discards whitespace and never uses context across it.
    Each distinct word is then encoded once per task, producing the same ids several times faster.
    With ``literal_specials``, special token strings in the input are encoded as ordinary text.
    """

    tokenizer_file: str
    end_id: int
    wordwise: bool = False
    literal_specials: bool = False

    @cached_property
    def dtype(self) -> str:
        """The smallest little-endian unsigned dtype that fits every token id."""
        token_ids = Tokenizer.from_file(self.tokenizer_file).get_vocab().values()
        return "<u2" if max(self.end_id, *token_ids) < 2**16 else "<u4"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"


def write_shards(
    texts: DataFrame, output_dir: str, config: TokenizerConfig
) -> DataFrame:
    """Tokenize each partition of ``id`` and non-null ``text`` into one file in ``output_dir``.

    Files are written lazily, when the returned DataFrame is evaluated. It contains each row's
    ``id``, ``shard``, ``position`` in the shard, token ``offset`` and ``n_tokens``. A file becomes
    visible only once it is complete, and a rerun task overwrites it.
    """
    spark = texts.sparkSession
    location = SharedPath(spark, output_dir).qualified()
    dtype = config.dtype
    tokenizer_json = spark.sparkContext.broadcast(
        Path(config.tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        rows_written = 0
        tokens_written = 0
        slice_bytes = _WORDWISE_SLICE_BYTES if config.wordwise else SLICE_BYTES
        with ExitStack() as stack:
            for batch in slice_batches(batches, max_bytes=slice_bytes):
                if not rows_written:
                    encode = _build_encoder(tokenizer_json.value, config, dtype)
                    stream = stack.enter_context(
                        new_file(f"{location}/{shard_name(shard_id)}")
                    )
                token_ids, lengths = encode(batch["text"])
                stream.write(np.insert(token_ids, np.cumsum(lengths), config.end_id))
                # Arrow's allocator would retain freed pages, which count toward executor memory.
                pa.default_memory_pool().release_unused()
                offsets = tokens_written + lengths_to_offsets(lengths + 1)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "shard": np.full(batch.num_rows, shard_id, np.int32),
                        "position": rows_written + np.arange(batch.num_rows),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                rows_written, tokens_written = (
                    rows_written + batch.num_rows,
                    offsets[-1],
                )

    index_schema = "shard int, position bigint, offset bigint, n_tokens bigint"
    return texts.mapInArrow(
        write_partition, f"{texts.select('id').schema.toDDL()}, {index_schema}"
    )


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success."""
    filesystem, path = resolve_arrow_path(location)
    directory = posixpath.dirname(path)
    temp_path = f"{directory}/_{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each sequence of token ids into one binary value."""
    offsets = pa.array(lengths_to_offsets(lengths) * token_ids.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _build_encoder(
    tokenizer_json: str, config: TokenizerConfig, dtype: str
) -> Callable[[pa.Array], EncodedBatch]:
    """Return a function that encodes texts into flat token ids and per-text token counts."""
    # Spark gives each task one core, but the library would start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = config.literal_specials
    if config.wordwise:
        return WordwiseEncoder(tokenizer, dtype).encode
    return partial(_encode_full_texts, tokenizer, dtype)


def _encode_full_texts(
    tokenizer: Tokenizer, dtype: str, texts: pa.Array
) -> EncodedBatch:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    token_ids = [np.array(encoding.ids, dtype) for encoding in encodings]
    return np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])


class WordwiseEncoder:
    """Encodes texts word by word, using a size-bounded cache of each word's token ids."""

    def __init__(
        self, tokenizer: Tokenizer, dtype: str, max_bytes: int = _WORD_CACHE_BYTES
    ) -> None:
        self._tokenizer = tokenizer
        self._dtype = np.dtype(dtype)
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        byte_lengths = pc.binary_length(token_ids).to_numpy()
        lengths = (
            segment_sums(byte_lengths, word_lists.offsets.to_numpy())
            // self._dtype.itemsize
        )
        return (
            np.frombuffer(token_ids.buffers()[2], self._dtype, lengths.sum()),
            lengths,
        )

    def _ids_of(self, words: pa.Array) -> pa.BinaryArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batch_starts = range(0, len(uncached), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(uncached[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(np.array(encoding.ids, self._dtype), lengths)
