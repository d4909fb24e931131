"""Named entity recognition for the locations, organisations and people in reviews."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from escale.functions.literals import first_match, is_in, record

# A recogniser returns a list of entities per input text, each with `texte` and `type` keys.
Recogniser = Callable[[list[str]], Iterable[list[Mapping[str, str]]]]

# French cue words that precede each entity type.
CUES = {
    "PER": ("m.", "mme", "monsieur", "madame", "guide", "avec"),
    "ORG": ("chez", "agence", "compagnie", "hôtel", "restaurant"),
    "LOC": ("à", "au", "aux", "de", "du", "d", "en", "vers", "depuis", "pour"),
}

_NAME_WORD = r"(?:\p{Lu}[\x27’])?+\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
_CUE_AND_NAME = (
    r"(?<![\p{L}\p{M}])(M\.|[\p{L}\p{M}]++)(?:,?+\h++|[\x27’])"
    rf"({_NAME_WORD}(?:[ -]{_NAME_WORD})*+)"
)


def extract_capitalised_names(text_expr: str, destination_expr: str) -> Column:
    """Extract sequences of capitalised words and infer their entity type from the preceding word.

    This needs no model, but misses a name that starts a sentence or is not capitalised.
    """
    cues, names = (
        f"regexp_extract_all({text_expr}, r'{_CUE_AND_NAME}', {group})"
        for group in (1, 2)
    )
    type_from_cue = first_match(
        {
            entity_type: is_in("lower(cue)", words)
            for entity_type, words in CUES.items()
        },
        "MISC",
    )
    entity = record(
        texte="name",
        type=f"if(lower(name) = {destination_expr}, 'LOC', {type_from_cue})",
    )
    return expr(f"zip_with({cues}, {names}, (cue, name) -> {entity})")


def extract_model_entities(
    text_expr: str, load_recogniser: Callable[[], Recogniser]
) -> Column:
    """Extract entities with a language model; `load_recogniser` runs once per task."""

    def recognise(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        recogniser = load_recogniser()
        for texts in batches:
            unique_texts = list(texts.unique())
            yield texts.map(dict(zip(unique_texts, recogniser(unique_texts))).get)

    return pandas_udf(recognise, "array<struct<texte string, type string>>")(
        expr(text_expr)
    )


def spacy_recogniser(model: str) -> Recogniser:
    """Build a recogniser from a spaCy model, which must be installed on the executors."""
    try:
        import spacy
    except ImportError as error:
        raise ImportError(
            "install the extra `escale[entities]` on the executors"
        ) from error

    nlp = spacy.load(model)
    return lambda texts: (
        [{"texte": entity.text, "type": entity.label_} for entity in document.ents]
        for document in nlp.pipe(texts)
    )
