"""Customer reviews (`retour_client`), read in full against a lexicon."""

from pyspark.sql import DataFrame

from escale.functions.literals import map_lookup, is_in, record
from escale.functions.numbers import ratio_or_zero
from escale.functions.text import tokens
from escale.operators.frames import (
    aggregate,
    top_n_per_group,
    join_key_aggregate,
    with_columns,
)
from escale.operators.lookups import collect_if_small
from escale.operators.ordering import Ordered
from escale.operators.sentiment import with_sentiment_class
from escale.session import run_concurrently
from escale.sources.workspace import checkpoint

KEY_WORD_CLASSES = ("ADJ", "NOUN", "PROPN")
# One task counts the words of so much text; their counts take some twenty times the room.
TEXT_BYTES_PER_TASK = 4 << 20

_ENTRY = record(
    lemma="lemma",
    is_key=is_in("pos", KEY_WORD_CLASSES),
    is_stop="is_stop",
    polarity="polarity",
)
_ENTRY_TYPE = "struct<lemma string, is_key boolean, is_stop boolean, polarity int>"


def with_words(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `words`: each `token` of the review, in order, with its lexicon `entry` if it has one.

    `_polarities` lists those of the words that have one. A small lexicon becomes a constant, and
    nothing is shuffled. A larger one is joined.
    """
    entries = lexicon.selectExpr("word AS token", f"{_ENTRY} AS entry")
    few = collect_if_small(entries)
    if few is None:
        polarities = "filter(words.entry.polarity, polarity -> polarity != 0)"
        return with_columns(_join_words(rows, entries), _polarities=polarities)
    by_token = {token: entry.asDict() for token, entry in few}
    word = record(token="token", entry=map_lookup("token", by_token, _ENTRY_TYPE))
    # Few tokens have a polarity, so a job that needs only the sentiment looks up no other entry.
    polar = {
        token: entry["polarity"]
        for token, entry in by_token.items()
        if entry["polarity"]
    }
    rated = f"filter(_tokens, token -> {is_in('token', polar) if polar else 'false'})"
    return with_columns(
        with_columns(rows, _tokens=tokens("retour_client")),
        words=f"transform(_tokens, token -> {word})",
        _polarities=f"transform({rated}, token -> {map_lookup('token', polar, 'int')})",
    ).drop("_tokens")


def _join_words(rows: DataFrame, entries: DataFrame) -> DataFrame:
    keyed = with_columns(rows, _text="unhex(sha2(retour_client, 256))")
    in_place = keyed.dropDuplicates(["_text"]).selectExpr(
        "_text", f"posexplode({tokens('retour_client')}) AS (place, token)"
    )
    in_order = (
        "sort_array(collect_list(struct(place, struct(token, entry) AS word))).word"
    )
    texts = aggregate(
        in_place.join(entries, "token", "left"), ["_text"], words=in_order
    )
    joined = join_key_aggregate(keyed, texts, "_text", "left").drop("_text")
    return with_columns(joined, words="coalesce(words, array())")


def annotate(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add tokens, useful words, lemmas, key words and sentiment; unselected ones cost nothing."""
    annotated = with_columns(
        with_words(rows, lexicon),
        tokens="words.token",
        mots_utiles="filter(words, word -> word.entry.is_stop IS NOT TRUE).token",
        mots_propres="concat_ws(' ', transform(words, w -> coalesce(w.entry.lemma, w.token)))",
        mots_cles="filter(words, word -> word.entry.is_key).token",
        score_avis=ratio_or_zero(
            "reduce(_polarities, 0L, (a, b) -> a + b)", "size(_polarities)"
        ),
    )
    return with_sentiment_class(annotated.drop("words", "_polarities"), "score_avis")


def label_distinct_reviews(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct review with its sentiment and key words, numbered by sentiment and text."""
    texts = annotate(
        aggregate(rows, ["retour_client"], nb_sejours="count(*)"), lexicon
    ).selectExpr(
        "retour_client",
        "sentiment_avis_label",
        "concat_ws(', ', mots_cles) AS mots_cles",
        "nb_sejours",
    )
    # Ordering reads its input twice, and annotating is the costly part.
    return Ordered(
        checkpoint(texts), ["sentiment_avis_label", "retour_client"]
    ).with_position()


def extract_keywords(
    rows: DataFrame, lexicon: DataFrame, n_words: int = 5
) -> DataFrame:
    """Each trip's useful words of highest TF-IDF; its distinct reviews are one document."""
    texts = checkpoint(rows.select("trip_id", "retour_client").distinct())
    [n_bytes] = aggregate(
        texts, n_bytes="coalesce(sum(octet_length(retour_client)), 0)"
    ).first()
    n_tasks = max(
        n_bytes // TEXT_BYTES_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    useful = texts.selectExpr(
        "trip_id", f"explode({tokens('retour_client')}) AS word"
    ).join(lexicon.filter("is_stop"), "word", "left_anti")
    # Few words recur within a trip, so counting before the shuffle would only fill the memory.
    dealt = useful.repartition(n_tasks, "trip_id", "word")
    counts = checkpoint(aggregate(dealt, ["trip_id", "word"], tf="count(*)"))
    with_spread, n_documents = run_concurrently(
        rows.sparkSession,
        lambda: join_key_aggregate(
            counts, aggregate(counts, ["word"], df="count(*)"), "word"
        ),
        counts.select("trip_id").distinct().count,
    )
    scored = with_columns(with_spread, score=f"tf * ln({n_documents} / df)")
    best = top_n_per_group(scored, ["trip_id"], "score DESC, word", n_words)
    return best.select("trip_id", "rang", "word", "tf", "df", "score")


def top_lemmas(
    labelled: DataFrame, lexicon: DataFrame, n_lemmas: int = 20
) -> DataFrame:
    """The key-word lemmas that the most reviews of each `classe` mention."""
    lemmas = "array_distinct(filter(words, word -> word.entry.is_key).entry.lemma)"
    # Every written review also mentions the null lemma, whose count is then the class's total.
    mentions = with_words(labelled, lexicon).selectExpr(
        "classe",
        f"explode(if(retour_client = '', NULL, array_append({lemmas}, NULL))) AS lemma",
    )
    counts = aggregate(mentions, ["classe", "lemma"], n_reviews="count(*)")
    leading = top_n_per_group(
        counts, ["classe"], "n_reviews DESC, lemma NULLS FIRST", n_lemmas + 1
    )
    return leading.selectExpr(
        "classe",
        "rang - 1 AS rang",
        "lemma",
        "n_reviews",
        "n_reviews / max(n_reviews) OVER (PARTITION BY classe) AS share",
    ).filter("lemma IS NOT NULL")
