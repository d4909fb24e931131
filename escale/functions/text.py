"""Text normalisation and tokenisation."""

from escale.functions.literals import literal, is_in

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in exported data, in lower case.
MISSING_MARKERS = ("nan", "na", "n/a", "null", "none")


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` would only remove spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def strip_and_lower(text: str) -> str:
    """Strip and lowercase the text so comparisons ignore case and surrounding whitespace."""
    # Fast path: most values are already one lowercase word, and checking is cheaper than stripping.
    return (
        rf"if({text} RLIKE r'\A[a-zà-ÿ_]++\z', {text}, lower({strip_whitespace(text)}))"
    )


def normalize_text(column: str) -> str:
    """Strip and lowercase a value, returning null for blanks and missing-value markers."""
    text = strip_and_lower(column)
    # Using the text twice in the condition triggers subexpression elimination, so it is computed once.
    return f"if({text} = '' OR {is_in(text, MISSING_MARKERS)}, NULL, {text})"


def group_name(category: str) -> str:
    """Return the category, replacing null with a placeholder group label."""
    return f"coalesce({category}, 'valeur_manquante')"


def tokens(text: str) -> str:
    """Extract runs of letters, combining marks and digits, in order of appearance."""
    return rf"regexp_extract_all({text}, r'[\p{{L}}\p{{M}}\p{{Nd}}]++', 0)"
