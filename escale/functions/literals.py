"""Build SQL literals from Python values, plus lookup and conditional expressions over them."""

import json
import math
import zlib
from collections.abc import Iterable, Mapping

# Also escape dollar signs, or Spark would apply variable substitution to `${name}` in the string.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
_KEYS_PER_MAP = 10


def literal(value: str | float | None) -> str:
    """Return a string, numeric or null SQL literal. Safe for values that come from the data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def nested_literal(value: list | dict, data_type: str) -> str:
    """Return an array, map or struct literal from JSON, which the optimiser parses only once."""
    return f"from_json({literal(json.dumps(value, ensure_ascii=False))}, '{data_type}')"


def map_lookup(key: str, mapping: Mapping[str, object], value_type: str) -> str:
    """Look up a string key in a constant mapping, returning null if it is absent.

    Spark map lookups are linear scans, so the mapping is hash-bucketed into small maps using
    CRC32, which gives the same result in Python and Spark.
    """
    n_buckets = len(mapping) // _KEYS_PER_MAP + 1
    if n_buckets == 1:
        return f"{nested_literal(dict(mapping), f'map<string, {value_type}>')}[{key}]"
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for map_key in sorted(mapping):
        buckets[zlib.crc32(map_key.encode()) % n_buckets][map_key] = mapping[map_key]
    buckets_expr = nested_literal(buckets, f"array<map<string, {value_type}>>")
    return f"get({buckets_expr}, int(crc32(binary({key})) % {n_buckets}))[{key}]"


def literals(values: Iterable) -> str:
    """Return the values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def record(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def is_in(value: str, candidates: Iterable) -> str:
    """Check whether `value` is one of the candidates; null input gives null."""
    return f"{value} IN ({literals(candidates)})"


def name_at_index(index: str, names: Iterable[str]) -> str:
    """Return the name at a zero-based index, falling back to the index as a string."""
    return f"coalesce(get(array({literals(names)}), {index}), string({index}))"


def first_match(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the name of the first true condition, or `otherwise` if none match."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(name)}" for name, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matches(conditions: Mapping[str, str]) -> str:
    """Return the names of all true conditions, in the given order."""
    names = array(
        f"if({cond}, {literal(name)}, '')" for name, cond in conditions.items()
    )
    return f"array_remove(CAST({names} AS array<string>), '')"
