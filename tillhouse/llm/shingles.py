"""Executor-side steps of the Jaccard join: build shingle sets from texts and link similar sets within a block."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tillhouse.llm.divide_skip import InvertedIndex
from tillhouse.llm.words import (
    WHITESPACE_DELIMITED,
    Words,
    hash_ngrams,
    lengths_to_offsets,
)

SHINGLES_TYPE = pa.list_(pa.int64())
SKETCH = pa.struct(
    [
        ("hash", pa.int64()),
        ("check", pa.int64()),
        ("size", pa.int64()),
        ("screened", SHINGLES_TYPE),
    ]
)


@dataclass(frozen=True)
class Shingler:
    """Hashes every n-gram of ``words`` words. Sketches sample the lowest ``screened_share`` of the hash range."""

    words: int
    screened_share: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.split(texts, WHITESPACE_DELIMITED)
        hashes = words.hashes()
        ngrams, sets = hash_ngrams(hashes, self.words), []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.words:
                sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                shingles = np.sort(ngrams[start : end - self.words + 1])
                sets.append(
                    shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
                )
        return sets

    def lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a column of type ``SHINGLES_TYPE``."""
        return _to_list_array(self.sets(texts))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's 128-bit hash, its size and its shingles in the sampled hash range."""
        sets = self.sets(texts)
        digest_halves = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
        max_sampled_hash = min(int(self.screened_share * 2**64), 2**64 - 1) - 2**63
        sampled = _to_list_array(
            [
                shingles[: shingles.searchsorted(max_sampled_hash, "right")]
                for shingles in sets
            ]
        )
        columns = [
            digest_halves[::2],
            digest_halves[1::2],
            np.array(list(map(len, sets))),
            sampled,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH))


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
    )


def link_similar_sets_in_block(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each probe set to the block's smaller indexed sets that meet the Jaccard ``threshold``.

    Returns one row per set linked in this block: its key, the smallest key in its local connected component, and
    the number of documents represented by the sets it links to.
    """
    block = block.sort_by(
        [(pc.field("key", "id"), "ascending"), (pc.field("key", "digest"), "ascending")]
    )
    ids, sizes, doc_counts, is_probe = (
        block[name].to_numpy() for name in ("set_id", "size", "copies", "visits")
    )
    shingles = block["shingles"].combine_chunks()
    indexed_rows = np.flatnonzero(~is_probe)
    indexed_rows = indexed_rows[
        np.argsort(pc.list_element(shingles, 0).to_numpy()[indexed_rows], kind="stable")
    ]
    index = InvertedIndex(
        shingles.take(indexed_rows).flatten().to_numpy(), sizes[indexed_rows]
    )

    # A set that probes its own block has two adjacent rows; use the first as its union-find node.
    node = np.arange(len(ids)) - np.append(False, ids[1:] == ids[:-1])
    parent = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for probe in np.flatnonzero(is_probe).tolist():
        size = int(sizes[probe])
        records, overlap = index.occurring(
            shingles[probe].values.to_numpy(), ceil(threshold * size)
        )
        candidates = indexed_rows[records]
        is_smaller = (sizes[candidates] < size) | (
            (sizes[candidates] == size) & (ids[candidates] < ids[probe])
        )
        matches = candidates[
            is_smaller
            & (
                overlap * threshold.denominator
                >= (size + sizes[candidates] - overlap) * threshold.numerator
            )
        ]
        if len(matches):
            links[node[probe]] += doc_counts[matches].sum()
            links[node[matches]] += doc_counts[probe]
            matched_nodes = node[np.append(matches, probe)]
            roots = _find_roots(parent, matched_nodes)
            parent[roots] = parent[matched_nodes] = roots.min()
    linked, keys = np.flatnonzero(links), block["key"]
    return pa.table(
        {
            "node": keys.take(linked),
            "neighbour": keys.take(_find_roots(parent, linked)),
            "links": links[linked],
        }
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((ancestors := parent[nodes]) != nodes).any():
        nodes = ancestors
    return nodes
