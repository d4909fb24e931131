"""Format-preserving pseudonymization of PII using only built-in functions.

Each value is encoded as mixed-radix symbols and permuted by a keyed Feistel network. The mapping is
deterministic across documents and one-to-one, and needs no lookup table or shuffle. A pseudonym
preserves the length and punctuation of the original value and still passes validation.

This is pseudonymization, not anonymization: anyone with the key can reverse it. The key is part of
the query plan, so keep plans and event logs as private as the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from escale.functions.literals import literal, record
from escale.llm.corpus import let, with_struct_fields

FEISTEL_STEPS = 10

# There are 17 * 4297 days from 1900 through 2099.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)
# One- and two-digit country calling codes are listed; all others have three digits.
_CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
_ALPHANUMERIC = "[0-9A-Za-z]"
# A match must not be part of a longer word or dotted number.
_LEFT_BOUNDARY = rf"(?<!{_ALPHANUMERIC})(?<!\d\.)"
_RIGHT_BOUNDARY = rf"(?!{_ALPHANUMERIC}|\.\d)"
# Lines with none of these characters and no access key prefix cannot match and are skipped.
_PREFILTER_PATTERN = "[0123456789@=:]"
_ACCESS_KEY_PREFIX = "AKIA"


@dataclass(frozen=True)
class _Cipher:
    """SQL builder for keyed permutations. Each `tweak` selects an independent permutation."""

    secret: str

    def symbols(self, symbols: str, radices: str, tweak: str) -> str:
        """Build SQL that encrypts an array of integers, each less than its radix.

        The Feistel halves are the even and odd positions. Each round adds a keyed hash of one half
        to the other. Every round is invertible, so the network is one-to-one.
        """
        fixed_half = "string(filter(state, (s, i) -> i % 2 != step % 2))"
        seed = f"sha2(concat_ws('|', '{self.secret}', {tweak}, step, string(rs), {fixed_half}), 256)"
        offset = "bigint(conv(left(sha2(concat(seed, i), 256), 15), 16, 10))"
        next_state = f"transform(state, (s, i) -> if(i % 2 = step % 2, (s + {offset}) % rs[i], s))"
        network = f"""aggregate(
            sequence(0, {FEISTEL_STEPS - 1}),
            CAST({symbols} AS array<bigint>),
            (state, step) -> {let("seed", seed, next_state)})"""
        return let("rs", radices, network)

    def characters(self, text: str, tweak: str) -> str:
        """Build SQL that encrypts ASCII alphanumerics within their class (digit, upper, lower)."""
        base = "if(c < 65, 48, if(c < 97, 65, 97))"
        permuted = self.symbols(
            f"transform(codes, c -> c - {base})",
            "transform(codes, c -> if(c < 65, 10, 26))",
            tweak,
        )
        ciphertext = (
            f"array_join(zip_with(codes, {permuted}, (c, s) -> char({base} + s)), '')"
        )
        return let(
            "codes",
            f"transform(regexp_extract_all({text}, '.', 0), c -> ascii(c))",
            ciphertext,
        )


@dataclass(frozen=True)
class _PiiFormat:
    """The pattern, validation and pseudonymization rule for one PII format.

    Its SQL can reference the match as `value` and the match's alphanumeric characters as `plain`.
    `permuted` builds the SQL for the pseudonym's alphanumeric characters.
    """

    kind: str
    pattern: str
    valid: str
    permuted: Callable[[_Cipher], str]


def _luhn_sum(digits: str) -> str:
    weighted = "if(i % 2 = 0, int(d), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)])"
    terms = f"transform(split(reverse({digits}), ''), (d, i) -> {weighted})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _pseudonymize_card(cipher: _Cipher) -> str:
    """Encrypt a card number, keeping the first (network) digit and recomputing the check digit."""
    middle = cipher.characters(
        "substr(plain, 2, length(plain) - 2)", "'card', left(plain, 1)"
    )
    check_digit = f"pmod(-{_luhn_sum('concat(body, 0)')}, 10)"
    return let(
        "body", f"concat(left(plain, 1), {middle})", f"concat(body, {check_digit})"
    )


def _modulo_97(text: str) -> str:
    numbers = f"transform(split({text}, ''), c -> int(conv(c, 36, 10)))"
    return (
        f"aggregate({numbers}, 0, (rest, n) -> (rest * if(n < 10, 10, 100) + n) % 97)"
    )


def _pseudonymize_iban(cipher: _Cipher) -> str:
    """Encrypt an IBAN, keeping the country code and recomputing the check digits."""
    account = cipher.characters("substr(plain, 5)", "'iban', left(plain, 2)")
    check_digits = (
        f"lpad(98 - {_modulo_97('concat(account, left(plain, 2), 0, 0)')}, 2, '0')"
    )
    return let("account", account, f"concat(left(plain, 2), {check_digits}, account)")


def _pseudonymize_phone(cipher: _Cipher) -> str:
    """Encrypt only the national number, so it maps the same way with or without a calling code."""
    international = f"regexp_extract(plain, {literal(f'^({_CALLING_CODE})')})"
    code = (
        f"if(startswith(value, '+'), {international}, left(plain, length(plain) - 10))"
    )
    national = cipher.characters("substr(plain, length(code) + 1)", "'phone'")
    return let("code", code, f"concat(code, {national})")


def _pseudonymize_ssn(cipher: _Cipher) -> str:
    """Encrypt an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    parts = "transform(split(value, '-'), (p, i) -> int(p) - if(i = 0 AND int(p) > 666, 2, 1))"
    formatted = (
        "format_string('%03d%02d%04d', n[0] + if(n[0] < 665, 1, 2), n[1] + 1, n[2] + 1)"
    )
    return let("n", cipher.symbols(parts, "array(898, 99, 9999)", "'ssn'"), formatted)


def _pseudonymize_ip_address(cipher: _Cipher) -> str:
    """Encrypt an IPv4 address, preserving the number of digits in each octet."""
    octet_min = "array(0, 10, 100)[length(o) - 1]"
    permuted = cipher.symbols(
        f"transform(octets, o -> int(o) - {octet_min})",
        "transform(octets, o -> array(10, 90, 156)[length(o) - 1])",
        "'ip'",
    )
    formatted = f"array_join(zip_with(octets, {permuted}, (o, s) -> string({octet_min} + s)), '')"
    return let("octets", "split(value, '[.]')", formatted)


def _pseudonymize_email(cipher: _Cipher) -> str:
    """Encrypt the local part of an email address, keeping the domain."""
    local_length = f"regexp_count(substring_index(value, '@', 1), '{_ALPHANUMERIC}')"
    local_part = cipher.characters(
        "left(plain, n)", "'email', lower(substr(plain, n + 1))"
    )
    return let("n", local_length, f"concat({local_part}, substr(plain, n + 1))")


def _pseudonymize_credential(cipher: _Cipher) -> str:
    """Encrypt a credential, keeping the access key prefix if present."""
    prefix_length = (
        f"if(startswith(plain, '{_ACCESS_KEY_PREFIX}'), {len(_ACCESS_KEY_PREFIX)}, 0)"
    )
    suffix = cipher.characters("substr(plain, n + 1)", "'credential'")
    return let("n", prefix_length, f"concat(left(plain, n), {suffix})")


def _date_format(pattern: str, order: str) -> _PiiFormat:
    """Build the format for dates in `order`, e.g. `ddMMyyyy`. All orders share one permutation."""
    parts = (
        f"substr(plain, {order.index(p) + 1}, {len(p)})" for p in ("yyyy", "MM", "dd")
    )
    day_offset = (
        f"datediff(try_cast(concat_ws('-', {', '.join(parts)}) AS date), {_FIRST_DAY})"
    )
    high, low = _DAY_RADICES

    def pseudonymize_date(cipher: _Cipher) -> str:
        symbols = let("n", day_offset, f"array(n DIV {low}, n % {low})")
        iso_date = f"string(date_add({_FIRST_DAY}, int(n[0] * {low} + n[1])))"
        replacement = (
            order.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        formatted = (
            f"regexp_replace({iso_date}, '(.+)-(.+)-(.+)', {literal(replacement)})"
        )
        return let(
            "n", cipher.symbols(symbols, f"array({high}, {low})", "'date'"), formatted
        )

    return _PiiFormat(
        "date",
        pattern,
        f"{day_offset} >= 0 AND {day_offset} < {high * low}",
        pseudonymize_date,
    )


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        "true",
        _pseudonymize_email,
    ),
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)",
        _modulo_97("concat(substr(plain, 5), left(plain, 4))") + " = 1",
        _pseudonymize_iban,
    ),
    _PiiFormat(
        "ip_address", rf"{_OCTET}(?:\.{_OCTET}){{3}}", "true", _pseudonymize_ip_address
    ),
    _date_format(r"\d{4}(?:-\d\d-|/\d\d/)\d\d", "yyyyMMdd"),
    _date_format(r"\d\d(?:\.\d\d\.|/\d\d/|-\d\d-)\d{4}", "ddMMyyyy"),
    _date_format(r"\d\d(?:/\d\d/|-\d\d-)\d{4}", "MMddyyyy"),
    _PiiFormat(
        "social_security",
        r"\d{3}-\d\d-\d{4}",
        "NOT value RLIKE '^(000|666|9)|-00-|-0000'",
        _pseudonymize_ssn,
    ),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){8,14}",
        "true",
        _pseudonymize_phone,
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _luhn_sum("plain") + " % 10 = 0",
        _pseudonymize_card,
    ),
    _PiiFormat(
        "credential",
        _ACCESS_KEY_PREFIX + "[0-9A-Z]{16}",
        "true",
        _pseudonymize_credential,
    ),
)

# Values assigned to names such as `password`. They have no fixed format to validate against.
_CREDENTIAL_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)(?:["']? ?= ?["']?|["']?: ?["'])"""
)
_CREDENTIAL_VALUE = r"""[^\s"']{6,256}+"""


def _replacement_sql(cipher: _Cipher) -> str:
    """Build SQL for the `kind` and `pseudonym` of a regex match `hit`.

    A match that fails validation gets a null kind and is left unchanged.
    """

    def build_replacement(kind: str, permuted: str) -> str:
        separators = f"split(value, '{_ALPHANUMERIC}')"
        interleaved = f"zip_with({separators}, split({permuted}, ''), (gap, c) -> concat_ws('', gap, c))"
        return record(
            kind=literal(kind), pseudonym=f"concat(name, array_join({interleaved}, ''))"
        )

    branches = " ".join(
        f"WHEN if(value RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false) "
        f"THEN {build_replacement(fmt.kind, fmt.permuted(cipher))}"
        for fmt in _PII_FORMATS
    )
    case_expr = f"""CASE {branches}
        WHEN name != '' THEN {build_replacement("credential", _pseudonymize_credential(cipher))}
        ELSE {record(kind="string(NULL)", pseudonym="hit")} END"""
    with_plain = let("plain", "regexp_replace(value, '[^0-9A-Za-z]', '')", case_expr)
    with_value = let("value", "substr(hit, length(name) + 1)", with_plain)
    return let(
        "name",
        f"regexp_extract(hit, {literal('^' + _CREDENTIAL_ASSIGNMENT)}, 0)",
        with_value,
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms, adding their count (`n_replaced`) and `kinds`.

    Covers payment cards and IBANs with a valid checksum, calendar dates from 1900 to 2099, IPv4
    addresses, phone and US Social Security numbers, the local part of email addresses, and
    credentials. A date such as 03/04/2020 is parsed day-first unless only month-first is valid.
    Non-ASCII letters and matches that fail validation are left unchanged. A null text stays null
    and has no replacements. Rows are processed independently, so duplicates get identical results.
    """
    if not key:
        raise ValueError("the key must not be empty")
    cipher = _Cipher(sha256(key.encode()).hexdigest())
    pii_pattern = "|".join(fmt.pattern for fmt in _PII_FORMATS)
    # In an ISO timestamp the time directly follows the date, with no word boundary in between.
    pattern = literal(
        rf"{_LEFT_BOUNDARY}(?:{_CREDENTIAL_ASSIGNMENT}{_CREDENTIAL_VALUE}|(?:{pii_pattern})(?:{_RIGHT_BOUNDARY}|(?=T\d\d:)))"
    )
    hits = f"transform(regexp_extract_all(line, {pattern}, 0), hit -> {_replacement_sql(cipher)})"
    segments = f"zip_with(split(line, {pattern}), hits.pseudonym, (a, b) -> concat_ws('', a, b))"
    replaced = let(
        "hits", hits, record(line=f"array_join({segments}, '')", kinds="hits.kind")
    )
    prefilter = (
        f"line RLIKE '{_PREFILTER_PATTERN}' OR contains(line, '{_ACCESS_KEY_PREFIX}')"
    )
    unchanged = record(line="line", kinds="CAST(array() AS array<string>)")
    lines = rf"transform(split(text, '\n'), line -> if({prefilter}, {replaced}, {unchanged}))"
    result = record(
        text=r"array_join(done.line, '\n')",
        n_replaced="bigint(size(found))",
        kinds="sort_array(array_distinct(found))",
    )
    replaced_kinds = (
        "coalesce(filter(flatten(done.kinds), kind -> kind IS NOT NULL), array())"
    )
    return with_struct_fields(
        docs, expr(let("done", lines, let("found", replaced_kinds, result)))
    )
