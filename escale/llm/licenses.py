"""License notice detection using an exact set-containment join of text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Prefix filtering orders words by corpus frequency, so a block is only compared with templates
whose rarest words it contains. Only built-in functions are used, and the texts are read once and
never shuffled.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from escale.functions.literals import literal, map_lookup, is_in, record
from escale.llm.corpus import DOCUMENT_KEY, let, words_sql
from escale.llm.joins import materialize
from escale.operators.frames import aggregate, with_columns_evaluated_once, with_columns
from escale.sources.tables import literal_table

# License names matched as exact phrases, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices of common licenses, keyed by label.
TEMPLATES = {
    "agpl": ["under the GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "cc-by": ["Licensed under CC BY", "Creative Commons Attribution License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl": ["under the GNU General Public License"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "lgpl": ["under the GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "mpl": ["subject to the terms of the Mozilla Public License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}


def _template_word_sets(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return each template's distinct `words` and the minimum overlap for a match (`needed`)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    p, q = Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    rows = [
        {"label": label, "template": text}
        for label, texts in templates.items()
        for text in texts
    ]
    templates_df = literal_table(
        docs.sparkSession, rows, "label string, template string"
    )
    word_sets = with_columns(
        templates_df, words=f"array_distinct({words_sql('template')})"
    )
    return with_columns(
        word_sets.filter("size(words) > 0"),
        needed=f"(size(words) * {p} + {q - 1}) DIV {q}",
    )


def _phrase_positions_sql(phrases: Mapping[str, str]) -> str:
    """Build SQL for the label and starting word index of each phrase occurrence in `text`."""
    empty_array = "CAST(array() AS array<struct<label: string, word: bigint>>)"
    searches = [empty_array]
    for phrase, label in phrases.items():
        words = phrase.split()
        is_match = " AND ".join(
            f"get(ws, i + {n}) = {literal(word)}" for n, word in enumerate(words)
        )
        starts = let(
            "ws", words_sql("text"), f"filter(sequence(0, size(ws)), i -> {is_match})"
        )
        occurrences = f"transform({starts}, i -> {record(label=literal(label), word='bigint(i)')})"
        prefilter = " AND ".join(
            f"contains(lowered, {literal(word)})" for word in reversed(words)
        )
        searches.append(f"if({prefilter}, {occurrences}, {empty_array})")
    return let("lowered", "lower(text)", f"concat({', '.join(searches)})")


def _tokenise_blocks(
    docs: DataFrame, template_sets: DataFrame, separator: str, *extra_exprs: str
) -> DataFrame:
    """Split each text into `blocks`, each with its word count and distinct template words."""
    vocabulary = sorted({word for row in template_sets.collect() for word in row.words})
    known_words = f"array_distinct(filter(ws, w -> {is_in('w', ['', *vocabulary])}))"
    block = let("ws", words_sql("block"), record(n_words="size(ws)", words=known_words))
    blocks = (
        f"transform(split(coalesce(text, ''), {literal(separator)}), block -> {block})"
    )
    return materialize(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", f"{blocks} AS blocks", *extra_exprs)
    )


def _containment_join(tokenised: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return all matching (block, template) pairs with the ranks of their `shared` words."""
    blocks = tokenised.selectExpr(
        "doc", "posexplode(blocks.words) AS (block_number, words)"
    )
    frequencies = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    template_rows = template_sets.collect()
    vocabulary = {word for row in template_rows for word in row.words}
    rarest_first = sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))
    rank = map_lookup(
        "w", {word: rank for rank, word in enumerate(rarest_first)}, "int"
    )
    ranks = f"sort_array(transform(words, w -> {rank}))"

    def explode_prefixes(df: DataFrame, overlap: str | int) -> DataFrame:
        ranked = with_columns(df.filter(f"size(words) >= {overlap}"), ranks=ranks).drop(
            "words"
        )
        prefix = f"slice(ranks, 1, int(size(ranks) - {overlap} + 1))"
        return with_columns_evaluated_once(ranked, "ranks").selectExpr(
            "*", f"posexplode({prefix}) AS (position, rank)"
        )

    min_overlap = min((row.needed for row in template_rows), default=1)
    length_filter = "size(b.ranks) >= t.needed"
    position_filter = (
        "least(size(b.ranks) - b.position, size(t.ranks) - t.position) >= t.needed"
    )
    # The templates are passed as an argument, so the broadcast does not grow with the corpus.
    candidates = (
        explode_prefixes(blocks, min_overlap)
        .alias("b")
        .join(
            broadcast(explode_prefixes(template_sets, "needed").alias("t")),
            expr(f"b.rank = t.rank AND {length_filter} AND {position_filter}"),
        )
    )
    overlaps = with_columns(candidates, shared="array_intersect(t.ranks, b.ranks)")
    # Keep each pair only at its rarest shared word, which deduplicates without a shuffle.
    return overlaps.filter(
        "size(shared) >= needed AND get(shared, 0) = t.rank"
    ).selectExpr(
        "doc",
        "block_number",
        "label",
        "template",
        "size(shared) / size(t.ranks) AS containment",
        "shared",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.9,
    separator: str = "\n",
) -> DataFrame:
    """Return all (block, template) pairs whose `containment` is at least `threshold`.

    The result has `doc_id`, the zero-based `block_number`, `label`, `template` and `containment`.
    Texts are split into blocks on the regex `separator`; split on blank lines for hard-wrapped
    text. Blocks and templates without words never match. Duplicate rows produce duplicate matches.
    """
    template_sets = _template_word_sets(docs, templates, threshold)
    matches = _containment_join(
        _tokenise_blocks(docs, template_sets, separator), template_sets
    )
    return matches.select(
        "doc.doc_id", "block_number", "label", "template", "containment"
    )


def scan(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    separator: str = "\n",
) -> DataFrame:
    """Return one row of license findings for each row of `docs`.

    `n_base` counts occurrences of the lowercase `phrases`, and `base_labels` holds their labels.
    `first_word` and `last_word` are the zero-based word indexes at which the first and last
    occurrences start, or null if there are none.

    `labels` adds the labels of matching templates, unless a match's words are a strict subset of
    another match's in the same block. For example, a CC BY-NC notice does not also count as CC BY.
    Tied templates all count. Labels are distinct, sorted and comma-separated.

    `score` is the highest containment of any match, or 0, and `matched_blocks` lists the numbers of
    the matching blocks. A null text has no words and no findings.
    """
    template_sets = _template_word_sets(docs, templates, threshold)
    tokenised = _tokenise_blocks(
        docs, template_sets, separator, f"{_phrase_positions_sql(phrases)} AS places"
    )
    is_subsumed = (
        "size(o.shared) > size(m.shared) AND size(array_except(m.shared, o.shared)) = 0"
    )
    per_block = aggregate(
        _containment_join(tokenised, template_sets),
        ["doc", "block_number"],
        score="max(containment)",
        matches="collect_set(struct(label, shared))",
    )
    most_specific_labels = (
        f"filter(matches, m -> NOT exists(matches, o -> {is_subsumed})).label"
    )
    per_document = aggregate(
        with_columns(per_block, found=most_specific_labels),
        ["doc"],
        score="max(score)",
        found="flatten(collect_set(found))",
        numbers="sort_array(collect_list(block_number))",
    )

    def format_labels(labels: str) -> str:
        return f"array_join(sort_array(array_distinct({labels})), ',')"

    doc_stats = tokenised.selectExpr(
        "doc",
        "places",
        "aggregate(blocks.n_words, 0L, (total, n) -> total + n) AS n_words",
    )
    return doc_stats.join(per_document, "doc", "left").selectExpr(
        "doc.doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        f"{format_labels('places.label')} AS base_labels",
        f"{format_labels('concat(places.label, coalesce(found, array()))')} AS labels",
        "coalesce(score, 0D) AS score",
        "coalesce(numbers, array()) AS matched_blocks",
    )
