"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Texts that share a signature prefix in any of the forest's tries are candidate pairs, and each pair
is verified on its full shingle sets. The search starts with the longest prefixes and shortens them
until the observed similarities indicate that the target recall is met (based on Bawa et al., 2005).
A corpus whose duplicates are all highly similar therefore avoids the cost of short prefixes.

Pairs are never materialized as rows. Identical texts are deduplicated first; the texts under each
trie node are then compared in bounded-size tiles, which return link counts and a spanning forest.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from escale.llm import components
from escale.llm.batches import TEXT_BYTES, with_arrow_columns
from escale.llm.corpus import DOCUMENT_KEY, unique_column_name
from escale.llm.joins import skew_join, prepare_join_side, materialize
from escale.llm.minhash import SIMILARITY_BANDS, TILE_RESULT_SCHEMA, Forest, verify_tile
from escale.operators.frames import aggregate, union_all, with_columns

# Approximate limits on texts and shingles per block. Each tile compares two blocks.
BLOCK_TEXTS = 768
BLOCK_SHINGLES = 500_000


def _shared_trie_nodes(texts: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """Return `text_id` and `tree` rows for every trie node at `depth` that holds multiple texts.

    `pivot` is the smallest text id in the node.
    """
    prefix = f"substring(signature, tree * {2 * forest.depth} + 1, {2 * depth})"
    trees = f"explode(sequence(0, {forest.n_trees - 1})) AS tree"
    paths = texts.selectExpr("text_id", "signature", trees)
    nodes = paths.selectExpr("text_id", "tree", f"xxhash64(tree, {prefix}) AS node")
    shared = aggregate(nodes, ["node"], pivot="min(text_id)", n_rows="count(*)").filter(
        "n_rows > 1"
    )
    return skew_join(nodes, materialize(shared), "node", "text_id")


def _candidate_texts(
    docs: DataFrame, texts: DataFrame, forest: Forest, depth: int
) -> DataFrame:
    """Return texts that share a trie node at `depth` (and possibly deeper), with their `shingles`."""
    candidate_ids = (
        _shared_trie_nodes(texts, forest, depth).select("text_id").distinct()
    )
    candidates = materialize(texts.join(prepare_join_side(candidate_ids), "text_id"))
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    candidate_docs = keyed.join(
        prepare_join_side(candidates.select("doc")), "doc"
    ).dropDuplicates(["doc"])
    shingled = with_arrow_columns(
        candidates.join(candidate_docs, "doc"),
        TEXT_BYTES,
        forest.shingles,
        "shingles array<bigint>",
    )
    return materialize(shingled.drop("doc", "text", "digest"))


def _find_links_at_depth(
    candidates: DataFrame,
    forest: Forest,
    threshold: Fraction,
    depth: int,
    prev_depth: int | None,
) -> DataFrame:
    """Return tile results for all pairs that share a prefix at `depth` but not at `prev_depth`."""
    # Group nodes by pivot to avoid shuffling each text once per tree.
    members = aggregate(
        _shared_trie_nodes(candidates, forest, depth),
        ["pivot", "text_id"],
        trees="bit_or(shiftleft(1L, tree))",
    )
    members = materialize(
        members.join(candidates.select("text_id", "n_shingles"), "text_id")
    )
    load = f"greatest(count(*) / {BLOCK_TEXTS}, sum(n_shingles) / {BLOCK_SHINGLES})"
    group_sizes = aggregate(
        members,
        ["pivot"],
        n_rows="count(*)",
        n_blocks=f"int(least(ceil({load}), count(*)))",
    )
    large_groups = materialize(group_sizes.filter("n_blocks > 1"))
    blocks = skew_join(members, large_groups, "pivot", "text_id", "left").selectExpr(
        "pivot",
        "text_id",
        "trees",
        "pmod(hash(text_id), coalesce(n_blocks, 1)) AS block",
        "coalesce(n_blocks, 1) AS n_blocks",
    )
    tiles = with_columns(
        blocks.join(candidates, "text_id"), other="explode(sequence(0, n_blocks - 1))"
    )
    tiles = with_columns(
        tiles, low="least(block, other)", high="greatest(block, other)"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, forest, threshold, depth, prev_depth)

    return materialize(
        tiles.groupBy("pivot", "low", "high").applyInArrow(verify, TILE_RESULT_SCHEMA)
    )


def _estimate_depth_for_recall(
    found: DataFrame, forest: Forest, threshold: float, target_recall: float, depth: int
) -> int:
    """Estimate the longest prefix that meets the target recall from the links found at `depth`.

    A link found with probability p is weighted by 1 / p. A pseudocount of one link is added at
    the threshold so that a small sample doesn't overestimate recall.
    """
    histogram = aggregate(
        found.select(explode("bands")), ["key"], n="sum(value)"
    ).collect()
    similarities = np.array(
        [threshold, *(max(k / SIMILARITY_BANDS, threshold) for k, _ in histogram)]
    )
    weights = np.array([1, *(n for _, n in histogram)]) / forest.recall(
        similarities, depth
    )
    while (
        depth > 1
        and np.average(forest.recall(similarities, depth), weights=weights)
        < target_recall
    ):
        depth -= 1
    return depth


def _search_until_recall(
    docs: DataFrame,
    texts: DataFrame,
    forest: Forest,
    threshold: float,
    target_recall: float,
) -> DataFrame:
    """Search progressively shorter prefixes until the target recall is met; return all tile results."""
    depths = range(1, forest.depth + 1)
    min_depth = max(
        (d for d in depths if forest.recall(threshold, d) >= target_recall), default=0
    )
    if not min_depth:
        raise ValueError(
            "the forest has too few trees for this threshold and target recall"
        )
    candidates = _candidate_texts(docs, texts, forest, min_depth)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    results = []
    depth = forest.depth
    prev_depth = None
    while depth != prev_depth:
        results.append(
            _find_links_at_depth(candidates, forest, exact_threshold, depth, prev_depth)
        )
        estimated_depth = _estimate_depth_for_recall(
            union_all(results), forest, threshold, target_recall, depth
        )
        depth, prev_depth = max(estimated_depth, min_depth), depth
    return union_all(results)


def _assign_similarity_classes(
    docs: DataFrame, threshold: float, target_recall: float, forest: Forest
) -> DataFrame:
    """Return each row's `doc` key, its class's smallest key (`first`), `n_links` and `class_size`."""
    if not (0 < threshold <= 1 and 0 < forest.n_trees < 64):
        raise ValueError("threshold must be above 0 and at most 1, with 1 to 63 trees")
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    schema = "digest binary, n_shingles bigint, signature binary"
    sketches = materialize(
        with_arrow_columns(keyed, TEXT_BYTES, forest.sketch, schema).drop("text")
    )
    deduplicated = aggregate(
        sketches.filter("digest IS NOT NULL"),
        ["digest"],
        doc="min(doc)",
        n_copies="count(*)",
        n_shingles="first(n_shingles)",
        signature="first(signature)",
    )
    texts = materialize(
        with_columns(deduplicated, text_id="monotonically_increasing_id()")
    )

    tile_results = _search_until_recall(docs, texts, forest, threshold, target_recall)
    edges = tile_results.filter("parent < text_id").selectExpr(
        "text_id AS node", "parent"
    )
    linked = (
        texts.join(
            aggregate(tile_results, ["text_id"], n_links="sum(n_links)"),
            "text_id",
            "left",
        )
        .filter("n_links > 0 OR n_copies > 1")
        .join(components.find_component_roots(edges), expr("text_id = node"), "left")
        .selectExpr(
            "digest",
            "doc",
            "n_copies",
            "coalesce(root, text_id) AS root",
            "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        )
    )
    linked = materialize(linked)
    classes = aggregate(linked, ["root"], first="min(doc)", n_rows="sum(n_copies)")
    per_digest = skew_join(linked, materialize(classes), "root", "digest").selectExpr(
        "digest", "first", "n_links", "n_rows AS class_size", "n_copies AS n_rows"
    )
    # Texts without words have a null digest. Salt them with non-matching join keys to avoid skew.
    salted_digest = "coalesce(digest, binary(string(hash(doc)))) AS digest"
    return skew_join(
        sketches.selectExpr("doc", salted_digest),
        materialize(per_digest),
        "digest",
        "doc",
        "left",
    ).selectExpr(
        "doc",
        "coalesce(first, doc) AS first",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(class_size, 1L) AS class_size",
    )


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    target_recall: float = 0.9999,
    forest: Forest = Forest(),
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `n_links` and `class_size` per row.

    Two rows are linked if the Jaccard similarity of their shingles is at least `threshold`,
    including identical texts and duplicate rows. A class is a connected component, identified by its
    smallest id (nulls first). A text shorter than a shingle counts as one shingle, and a text without
    words has no links. There are no false positives, and expected recall is at least `target_recall`.
    """
    return _assign_similarity_classes(
        docs, threshold, target_recall, forest
    ).selectExpr("doc.doc_id", "first.doc_id AS class_id", "n_links", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    target_recall: float = 0.9999,
    forest: Forest = Forest(),
) -> DataFrame:
    """Deduplicate to one row per similarity class, keeping the smallest id and all input columns."""
    duplicates = _assign_similarity_classes(
        docs, threshold, target_recall, forest
    ).filter("class_size > 1")
    key = unique_column_name(docs, "_doc")
    is_first = unique_column_name(docs, "_is_first")
    keep_flags = duplicates.selectExpr(
        f"doc AS {key}", f"doc = first AS {is_first}"
    ).distinct()
    flagged = with_columns(docs, **{key: DOCUMENT_KEY}).join(
        prepare_join_side(keep_flags), key, "left"
    )
    singletons = flagged.filter(f"{is_first} IS NULL")
    representatives = flagged.filter(is_first)
    return singletons.union(representatives.dropDuplicates([key])).drop(key, is_first)
