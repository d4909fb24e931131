"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of lowercased word hashes. Only built-in functions are used.

1. Order words by corpus frequency, rarest first, and deduplicate identical sets, keeping the first.
2. Generate candidates by joining on prefix words with length, positional and parity filters. The
   prefix holds a set's rarest words, and two similar sets must share at least one of them.
3. Fetch the full word sets for the candidates only and verify their exact Jaccard similarity.

All comparisons are semi-joins, so they stop at a line's first match and never produce pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from escale.functions.literals import array, nested_literal
from escale.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    remove_lines_sql,
    word_hashes_sql,
)
from escale.llm.joins import is_hot_key, skew_join, prepare_join_side, materialize
from escale.operators.frames import (
    aggregate,
    with_columns_evaluated_once,
    top_n_per_group,
    with_columns,
)

# Number of hash slots for counting word frequencies, independent of vocabulary size.
FREQUENCY_SLOTS = 1 << 18
# Target number of lines per block when verifying a candidate group.
BLOCK_LINES = 512
# A multi-block group is first compared against this many of its earliest lines.
LEADING_LINES = 32

_BUCKET_SLOTS = 1 << 14
# Below this many words, 64 parity bits are as selective as 128.
_LONG_LINE_THRESHOLD = 64
_SIGNATURE_COLUMNS = ["size", "parity", "half_parity"]


@dataclass(frozen=True)
class _SimilarityFilters:
    """SQL predicates on two lines `a` and `b`, using integer arithmetic so that ties are exact."""

    threshold: Fraction

    def _suffices(self, overlap: str) -> str:
        p, q = self.threshold.as_integer_ratio()
        return f"({overlap}) * {p + q}L >= (a.size + b.size) * {p}L"

    @property
    def smallest_partner(self) -> str:
        p, q = self.threshold.as_integer_ratio()
        return f"int((size * {p}L + {q - 1}) DIV {q})"

    @property
    def length(self) -> str:
        return self._suffices("least(a.size, b.size)")

    @property
    def position(self) -> str:
        """Positional filter: both lines have enough words left from their first shared word on."""
        return self._suffices("least(a.n_left, b.n_left)")

    @property
    def indexed(self) -> str:
        """Index prefix filter: the positional bound on the smaller line of any pair."""
        p, q = self.threshold.as_integer_ratio()
        return f"n_left * {p + q}L >= size * {2 * p}L"

    @property
    def parity(self) -> str:
        """Parity filter: each differing bit implies a word that is in only one of the lines."""

        def distance_filter(hamming_distance: str) -> str:
            return self._suffices(
                f"shiftright(a.size + b.size - ({hamming_distance}), 1)"
            )

        full_xor = "a.parity ^ b.parity"
        half_xor = "a.half_parity ^ b.half_parity"
        coarse = distance_filter(f"bit_count({full_xor})")
        fine = distance_filter(
            f"bit_count({half_xor}) + bit_count({full_xor} ^ {half_xor})"
        )
        return (
            f"{coarse} AND (a.half_parity IS NULL OR b.half_parity IS NULL OR {fine})"
        )

    @property
    def jaccard(self) -> str:
        return self._suffices("size(array_intersect(a.words, b.words))")


def _word_sets(docs: DataFrame) -> DataFrame:
    """Return the location, `line_id` and distinct word hashes of each line that has words."""
    keyed_docs = docs.selectExpr(
        f"{DOCUMENT_KEY} AS doc", r"split(text, '\n') AS lines"
    )
    lines = keyed_docs.selectExpr(
        "doc", "posexplode_outer(lines) AS (line_number, line)"
    ).selectExpr(
        "doc",
        "line_number",
        "monotonically_increasing_id() AS line_id",
        f"{word_hashes_sql('line')} AS words",
    )
    # Each word flips one of 64 parity bits. Long lines get a second bitmap for negative hashes.
    flip_bit = f"bits ^ {array(f'shiftleft(1L, {n})' for n in range(64))}[w & 63]"
    half_parity = f"aggregate(words, 0L, (bits, w) -> if(w < 0, {flip_bit}, bits))"
    with_signatures = with_columns(
        lines,
        size="size(words)",
        parity=f"aggregate(words, 0L, (bits, w) -> {flip_bit})",
        half_parity=f"if(size(words) < {_LONG_LINE_THRESHOLD}, NULL, {half_parity})",
    )
    return materialize(with_signatures, flat_arrays=True).filter("size > 0")


def _slot(word: str) -> str:
    return f"{word} & {FREQUENCY_SLOTS - 1}"


def _frequency_levels(lines: DataFrame) -> list[int]:
    """Return the log-scaled line frequency (below 128) of the words in each hash slot.

    Collisions only overestimate a word's frequency; the join is exact under any fixed word order.
    """
    slots = lines.selectExpr("explode(words) AS word").selectExpr(
        f"{_slot('word')} AS slot"
    )
    stats = (
        aggregate(slots, ["slot"], level="int(2 * log2(count(*)))")
        .toArrow()
        .to_pydict()
    )
    levels = dict(zip(stats["slot"], stats["level"]))
    return [levels.get(slot, 0) for slot in range(FREQUENCY_SLOTS)]


def _distinct_signatures(lines: DataFrame, filters: _SimilarityFilters) -> DataFrame:
    """Keep the first line per word set, replacing `words` with a `prefix` of its rarest words."""
    levels = nested_literal(_frequency_levels(lines), "array<bigint>")
    sort_key = f"shiftleft({levels}[{_slot('w')}], 56) | shiftrightunsigned(w, 8)"
    # Spark only uses a primitive sort if the array's elements are non-nullable.
    rarest_first = f"sort_array(transform(words, w -> coalesce({sort_key}, 0L)))"
    signatures = with_columns(
        with_columns(lines, words=rarest_first),
        set_hash="xxhash64(words)",
        prefix=f"transform(slice(words, 1, size - {filters.smallest_partner} + 1), w -> hash(w))",
    ).drop("words")
    deduplicated = top_n_per_group(
        signatures, ["set_hash", *_SIGNATURE_COLUMNS], "doc, line_number", limit=1
    )
    # Prefixes hold the rarest words, which gain little from dictionary encoding.
    return materialize(
        deduplicated.drop("rang", "set_hash"), flat_arrays=True, dictionaries=False
    )


def _in_hot_slot(entries: DataFrame) -> str:
    """Build a SQL predicate matching buckets whose hash slot holds over 0.1% of all entries."""
    slot = f"bucket & {_BUCKET_SLOTS - 1}"
    counts = materialize(aggregate(entries, [f"{slot} AS bucket"], n_rows="count(*)"))
    total = counts.selectExpr("sum(n_rows)").first()[0] or 0
    return is_hot_key(counts.filter(f"n_rows > {total // 1_000}"), slot)


def _candidate_prefix_entries(
    signatures: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the prefix entries (`bucket`, `line_id`) at which a line first matches a candidate.

    A bucket is keyed by word and size band. Two lines are compared in the smaller line's band.
    """
    bands = f"sequence(int(log(4, {filters.smallest_partner})), int(log(4, size)))"
    entries = (
        signatures.selectExpr("*", f"explode({bands}) AS band")
        .selectExpr("*", "posexplode(prefix) AS (position, word)")
        .selectExpr(
            "hash(word, band) AS bucket",
            "line_id",
            "size - position AS n_left",
            "size",
            "parity",
            f"if(band < int(log(4, {_LONG_LINE_THRESHOLD})), NULL, half_parity) AS half_parity",
        )
    )
    conditions = [
        "a.bucket = b.bucket",
        filters.parity,
        filters.length,
        filters.position,
    ]
    not_self = "a.line_id != b.line_id"

    def semi_join(
        left: DataFrame, right: DataFrame, *extra_conditions: str, hint: str = "merge"
    ) -> DataFrame:
        join_condition = expr(" AND ".join([*conditions, *extra_conditions]))
        return left.alias("a").join(
            right.alias("b").hint(hint), join_condition, "left_semi"
        )

    # Hot buckets bypass this join because it cannot split them, whereas verification can.
    is_hot = _in_hot_slot(entries)
    # Spark would infer the null check on only some join sides, which prevents exchange reuse.
    non_hot_entries = entries.filter(f"line_id IS NOT NULL AND NOT {is_hot}")
    # The more frequent, non-indexed words at the end of a prefix fill the large buckets but never
    # need to be compared with each other. Flag them after the shuffle so all join sides reuse it.
    partitioned = non_hot_entries.repartition("bucket")
    flagged = with_columns_evaluated_once(
        with_columns(partitioned, indexed=filters.indexed), "indexed"
    )
    indexed_matches = semi_join(
        flagged.filter("indexed").drop("indexed"), partitioned, not_self
    )
    # Indexed entries match themselves here; non-indexed ones must match an indexed candidate.
    # Few indexed entries have a match, so use a hash join to avoid sorting all entries again.
    matches = semi_join(
        flagged, indexed_matches, f"(a.indexed OR {not_self})", hint="shuffle_hash"
    )
    candidates = materialize(matches.drop("indexed"))
    # Skip pairs with the same previous bucket, since they are already compared there.
    previous_bucket = (
        "lag(bucket) OVER (PARTITION BY line_id ORDER BY n_left DESC, bucket)"
    )
    lagged = with_columns(candidates, previous=previous_bucket)
    first_matches = semi_join(
        lagged, lagged, not_self, "(a.previous = b.previous) IS NOT TRUE"
    )
    key_cols = ["bucket", "line_id"]
    return materialize(
        first_matches.select(key_cols).union(entries.filter(is_hot).select(key_cols))
    )


def _candidate_groups(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate lines with their words, group key (`pivot`) and the group's `n_blocks`.

    Buckets with the same minimum `line_id` are merged to avoid shuffling a long line once per
    prefix word.
    """
    pivots = aggregate(entries, ["bucket"], pivot="min(line_id)", n_rows="count(*)")
    merged = skew_join(entries, materialize(pivots), "bucket", "line_id").select(
        "pivot", "line_id"
    )
    members = materialize(merged.distinct())
    group_sizes = aggregate(members, ["pivot"], n_rows="count(*)").filter(
        f"n_rows > {BLOCK_LINES}"
    )
    n_blocks = f"int(ceil(coalesce(n_rows, 1) / {BLOCK_LINES}))"
    memberships = aggregate(
        skew_join(members, materialize(group_sizes), "pivot", "line_id", "left"),
        ["line_id"],
        memberships=f"collect_list(struct(pivot, {n_blocks} AS n_blocks))",
    )
    candidates = lines.drop("prefix", "set_hash").join(
        prepare_join_side(memberships), "line_id"
    )
    return materialize(candidates).selectExpr(
        "* EXCEPT (memberships)", "inline(memberships)"
    )


def _near_duplicate_line_ids(
    groups: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the `line_id` of each line that is similar to an earlier line in any of its groups."""
    conditions = [
        "a.pivot = b.pivot AND a.block = b.block",
        filters.length,
        filters.parity,
        "(b.doc, b.line_number) < (a.doc, a.line_number)",
        filters.jaccard,
    ]

    def assign_block(lines: DataFrame) -> DataFrame:
        return with_columns(lines, block="pmod(hash(line_id), n_blocks)")

    def replicate_to_blocks(lines: DataFrame) -> DataFrame:
        return with_columns(lines, block="explode(sequence(0, n_blocks - 1))")

    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        matches = later.alias("a").join(
            earlier.alias("b").hint("merge"),
            expr(" AND ".join(conditions)),
            "left_semi",
        )
        return matches.select("line_id").distinct()

    # Most lines in a large group match one of its leading lines, so only replicate the rest.
    large_groups = groups.filter("n_blocks > 1")
    leading_lines = top_n_per_group(
        large_groups, ["pivot"], "doc, line_number", LEADING_LINES
    )
    matched_ids = prepare_join_side(
        find_matches(assign_block(large_groups), replicate_to_blocks(leading_lines))
    )
    unmatched = groups.join(matched_ids, "line_id", "left_anti")
    return prepare_join_side(
        find_matches(replicate_to_blocks(unmatched), assign_block(groups)).union(
            matched_ids
        )
    )


def find_near_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the `doc` key and `line_number` of every near-duplicate of an earlier line.

    Lines are ordered by document id (nulls first), then by position. The earlier line may be in the
    same document and may itself be a duplicate. Lines without words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    filters = _SimilarityFilters(Fraction(threshold).limit_denominator(10_000))
    lines = _word_sets(docs)
    signatures = _distinct_signatures(lines, filters)
    groups = _candidate_groups(lines, _candidate_prefix_entries(signatures, filters))
    originals = signatures.join(
        _near_duplicate_line_ids(groups, filters), "line_id", "left_anti"
    )
    # Flatten the document key: primitive columns shuffle and sort faster than a struct.
    all_keys, original_keys = (
        df.select("doc.*", "line_number") for df in (lines, originals)
    )
    join_condition = "a.text_hash = b.text_hash AND a.line_number = b.line_number AND a.doc_id <=> b.doc_id"
    duplicates = all_keys.alias("a").join(
        original_keys.alias("b"), expr(join_condition), "left_anti"
    )
    return duplicates.selectExpr("struct(doc_id, text_hash) AS doc", "line_number")


def remove_near_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line is at least `threshold`.

    Every row is returned with its remaining `text`, which may be empty, and the zero-based numbers
    of its `removed_lines`. A null text stays null. Rows with the same id and text count as one
    document, so they are not deduplicated against each other.
    """
    removed_lines = aggregate(
        find_near_duplicate_lines(docs, threshold),
        ["doc"],
        numbers="sort_array(collect_set(line_number))",
    )
    return join_document_results(
        docs,
        prepare_join_side(removed_lines),
        text=remove_lines_sql("{result}.numbers"),
        removed_lines="coalesce({result}.numbers, array())",
    )
