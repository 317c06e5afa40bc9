"""Pack documents into training sequences using best-fit decreasing, following Ding et al. (2024)."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, text_or_empty
from tillhouse.llm.memory import (
    limit_arrow_batch_size,
    release_memory,
    release_memory_after,
)
from tillhouse.llm.vocabulary import ID_TYPE, Encoder, Vocabulary
from tillhouse.llm.words import (
    split_at_offsets,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_batch_slices,
    iter_equal_runs,
)
from tillhouse.session import get_shuffle_partitions

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids array<int>, doc_ids array<bigint>, lengths array<bigint>"
)

SEQUENCE_BITS = 32
"""Number of low bits of a sequence id that hold its index within the pool. The high bits hold the pool id."""


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences, given a byte-level BPE file, an end-of-document id and a sequence length.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is packed
    independently. This single shuffle mixes the sources, bounds task memory, and makes the result deterministic
    across input partitionings and task retries.

    Only documents longer than a sequence are split: into full sequences, plus a remainder that is packed like a
    short document. A null or empty text encodes to just the end id, and invalid UTF-8 bytes are read as U+FFFD.
    Every row is packed, including those with null or duplicate ids; ties in piece length are broken by ``doc_id``.
    Other columns are ignored. Empty input returns no rows.
    """

    tokenizer_path: str
    end_id: int
    window: int = 2048
    pool_bytes: int = 4 << 20

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with ``PIECE_SCHEMA``. ``ids`` holds token ids as little-endian uint32.

        ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in the sequence.
        """
        return self._packed(docs, lambda pieces: pieces, PIECE_SCHEMA)

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: ``ids`` padded to ``window``, plus each piece's document id and length."""
        return self._packed(
            docs,
            partial(_assemble_sequences, window=self.window, pad_id=pad_id),
            SEQUENCE_SCHEMA,
        )

    def _packed(
        self,
        docs: DataFrame,
        finalize: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        if self.window < 1:
            raise ValueError("a sequence must hold at least one token")
        limit_arrow_batch_size(docs.sparkSession)
        vocabulary = Vocabulary.read(self.tokenizer_path)
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty()).cast("bigint") + 1)).first()[
                0
            ]
            or 0
        )
        n_pools = max(round(total_bytes / self.pool_bytes), 1)
        keyed_docs = docs.select(
            F.pmod(F.xxhash64(document_key()), F.lit(n_pools))
            .cast("int")
            .alias("pool"),
            document_key().alias("key"),
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        partitioned = keyed_docs.repartitionById(
            min(n_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        sorted_df = partitioned.sortWithinPartitions("pool", "key").drop("key")
        packer = PoolPacker(vocabulary, self.end_id, self.window, 2 * self.pool_bytes)
        return sorted_df.mapInArrow(
            lambda batches: map(finalize, release_memory_after(packer.pieces(batches))),
            schema,
        )


@dataclass(frozen=True)
class PoolPacker:
    """Tokenizes and packs a task's pools, buffering at most ``most_bytes`` of text plus one document."""

    vocabulary: Vocabulary
    end_id: int
    window: int
    most_bytes: int

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack (``pool``, ``doc_id``, ``text``) rows, sorted by pool, into pieces. No sequence spans two batches."""
        encode = Encoder(self.vocabulary)
        release_memory()
        chunks = (
            batch[run]
            for batch in batches
            for run in iter_equal_runs(batch["pool"].to_numpy())
        )
        for pool_id, pool_chunks in groupby(
            chunks, lambda chunk: chunk["pool"][0].as_py()
        ):
            next_sequence_id = pool_id << SEQUENCE_BITS
            for pool_batch in _rebatch_by_bytes(pool_chunks, self.most_bytes):
                pieces = self._pack_pool(pool_batch, encode, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces
                release_memory()

    def _pack_pool(
        self, pool: pa.RecordBatch, encode: Encoder, first_sequence_id: int
    ) -> pa.RecordBatch:
        """Tokenize and pack one pool, returning its pieces sorted by sequence and offset."""
        encoded = [
            encode(pool["text"][batch_slice])
            for batch_slice in iter_batch_slices(pool["text"])
        ]
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        ids = np.insert(ids, np.cumsum(counts), self.end_id)
        doc_tokens = counts + 1

        n_pieces = -(-doc_tokens // self.window)
        doc_idx = np.repeat(np.arange(len(pool)), n_pieces)
        start = (
            np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
        ) * self.window
        length = np.minimum(doc_tokens[doc_idx] - start, self.window)
        sequence_idx, offset = best_fit_decreasing(length, self.window)
        pieces = {
            "doc_id": pool["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": offset,
            "ids": split_at_offsets(
                ids, lengths_to_offsets(length) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
        return pa.record_batch(pieces).take(np.lexsort((offset, sequence_idx)))


class WindowCapacityTree:
    """Indexes windows by remaining capacity, using a segment tree that stores the maximum under each node."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def add(self, window_id: int, capacity: int) -> None:
        """Insert a window with the given remaining capacity."""
        self._with_room.setdefault(capacity, []).append(window_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens and return its id and capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set_leaf(capacity, 0)
        return window_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces, longest first, to their best-fit windows. Return each piece's window id and offset."""
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = WindowCapacityTree(window)
    n_windows = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist(), strict=True
    ):
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows = max(n_windows, window_id + 1)
        window_ids[piece_idx], offsets[piece_idx] = window_id, window - capacity
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def _rebatch_by_bytes(
    chunks: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine a pool's rows into one batch, or several if duplicate rows push it over ``max_bytes``."""

    def assign_batch_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for chunk in chunks:
            byte_offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(chunk["text"]).to_numpy() + 1
            )
            total_bytes, batch_ids = byte_offsets[-1], byte_offsets[:-1] // max_bytes
            yield from (
                (batch_ids[run.start], chunk[run]) for run in iter_equal_runs(batch_ids)
            )

    for _, group in groupby(assign_batch_ids(), lambda pair: pair[0]):
        yield pa.concat_batches([chunk for _, chunk in group])


def _assemble_sequences(
    pieces: pa.RecordBatch, window: int, pad_id: int
) -> pa.RecordBatch:
    sequence_ids, first_piece_idx = np.unique(
        pieces["sequence_id"].to_numpy(), return_index=True
    )
    n_tokens = np.add.reduceat(pieces["length"].to_numpy(), first_piece_idx)
    ids = np.full((len(sequence_ids), window), pad_id, np.int32)
    ids[np.arange(window) < n_tokens[:, None]] = np.frombuffer(
        to_bytes_and_offsets(pieces["ids"])[0], ID_TYPE
    )
    list_offsets = np.append(first_piece_idx, len(pieces))
    sequences = {
        "sequence_id": sequence_ids,
        "ids": pa.ListArray.from_arrays(
            np.arange(len(sequence_ids) + 1) * window, ids.ravel()
        ),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, pieces["doc_id"]),
        "lengths": pa.ListArray.from_arrays(list_offsets, pieces["length"]),
    }
    return pa.record_batch(sequences)
