"""Executor-side LSH forest routines: shingling, MinHash signatures and per-tile verification."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from escale.llm.batches import Words, to_list_array, sizes_to_offsets, unpack_texts

# Number of bins in the histogram of link similarities (0 to 1), used to estimate recall.
SIMILARITY_BANDS = 100
TILE_RESULT_SCHEMA = (
    "text_id bigint, parent bigint, n_links bigint, bands map<int, bigint>"
)

_SHINGLES_PER_STEP = 512
_COLUMNS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class Forest:
    """An LSH forest of `n_trees` tries, each indexing a text by `depth` MinHash values."""

    shingle_words: int = 5
    n_trees: int = 32
    depth: int = 8

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts share a prefix of length `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = Words.of(texts)
        shingle_sets = []
        for windows in np.split(
            words.window_hashes(self.shingle_words), words.bounds[1:-1]
        ):
            hashes = np.sort(windows[: max(len(windows) - self.shingle_words + 1, 1)])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return shingle_sets

    def shingles(self, texts: pa.Array) -> dict:
        """Compute the `shingles` column for a batch of texts."""
        shingle_sets = self._shingle_sets(texts)
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        return {
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), offsets
            )
        }

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's `digest`, `n_shingles` and MinHash `signature` (2 bytes per hash)."""
        seeds = range(self.n_trees * self.depth)
        # Multiplying by an odd number permutes the 32-bit values.
        factors = np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )

        def compute_signature(shingles: np.ndarray) -> bytes:
            values = shingles.astype(np.uint32)
            chunks = np.split(
                values, range(_SHINGLES_PER_STEP, len(values), _SHINGLES_PER_STEP)
            )
            minima = [np.multiply.outer(chunk, factors).min(axis=0) for chunk in chunks]
            return np.minimum.reduce(minima).astype("<u2").tobytes()

        shingle_sets = self._shingle_sets(texts)
        return {
            "digest": [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ],
            "n_shingles": [len(s) for s in shingle_sets],
            "signature": [
                compute_signature(s) if len(s) else None for s in shingle_sets
            ],
        }

    def nodes(self, signatures: pa.Array, depth: int) -> np.ndarray:
        """Return the trie node id at `depth` per text and tree, numbered in sorted prefix order."""
        paths = (
            unpack_texts(signatures)[0].view("<u2").reshape(-1, self.depth)[:, :depth]
        )
        order = np.lexsort(paths.T[::-1])
        is_new_prefix = (paths[order][1:] != paths[order][:-1]).any(axis=1)
        nodes = np.empty(len(paths), np.int32)
        nodes[order] = sizes_to_offsets(is_new_prefix)
        return nodes.reshape(-1, self.n_trees)


def _count_shared_shingles(
    shingles: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (`left`, `right`) pair of texts using matrix products."""
    rows = np.repeat(np.arange(len(shingles)), shingles.value_lengths().to_numpy())
    _, ids, counts = np.unique(
        shingles.flatten(), return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts[ids] > 1)
    shared = shared[np.argsort(ids[shared])]
    rows = rows[shared]
    columns = sizes_to_offsets(counts > 1)[ids[shared]]
    n_columns = np.count_nonzero(counts > 1)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_columns - start)
        cells = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(shingles), width), np.float32)
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _local_component_roots(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    labels = np.arange(n_nodes)
    while ((src_labels := labels[src]) != (dst_labels := labels[dst])).any():
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def verify_tile(
    tile: pa.Table,
    forest: Forest,
    threshold: Fraction,
    depth: int,
    searched_depth: int | None,
) -> pa.Table:
    """Verify and aggregate the candidate pairs between blocks `low` and `high` of one group.

    To verify each pair only once, this tile handles a pair only if the first tree in which it
    collides at `depth` is among the group's `trees` and it did not collide at `searched_depth`.
    Returns one row per linked text, with its number of linked documents and the smallest text id in
    its connected component. The first row also holds the histogram of link similarities.
    """
    tile = tile.sort_by("text_id").combine_chunks().to_batches()[0]
    text_ids, n_copies, sizes, tree_masks, blocks = (
        tile[name].to_numpy()
        for name in ("text_id", "n_copies", "n_shingles", "trees", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    def find_collisions(prefix_depth: int) -> np.ndarray:
        nodes = forest.nodes(tile["signature"], prefix_depth)
        return nodes[left, None] == nodes[None, right]

    collisions = find_collisions(depth)
    is_candidate = collisions.any(axis=2) & (
        tree_masks[left, None] >> collisions.argmax(axis=2) & 1 == 1
    )
    if low == high:
        is_candidate &= left[:, None] < right
    if searched_depth:
        is_candidate &= ~find_collisions(searched_depth).any(axis=2)

    rows, columns = np.nonzero(is_candidate)
    src, dst = left[rows], right[columns]
    overlaps = (
        _count_shared_shingles(tile["shingles"], left, right)[rows, columns]
        if len(rows)
        else rows
    )
    union_sizes = sizes[src] + sizes[dst] - overlaps
    is_similar = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    src, dst = src[is_similar], dst[is_similar]

    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    np.add.at(n_links, dst, n_copies[src])
    linked = np.flatnonzero(n_links)
    histogram = np.unique(
        overlaps[is_similar] * SIMILARITY_BANDS // union_sizes[is_similar],
        return_counts=True,
    )
    return pa.table(
        {
            "text_id": text_ids[linked],
            "parent": text_ids[_local_component_roots(len(tile), src, dst)[linked]],
            "n_links": n_links[linked],
            "bands": pa.array(
                [None if row else list(zip(*histogram)) for row in range(len(linked))],
                pa.map_(pa.int32(), pa.int64()),
            ),
        }
    )
