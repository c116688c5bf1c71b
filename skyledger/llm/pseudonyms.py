"""Format-preserving pseudonymization of PII, using only native Spark expressions.

A value that passes validation for its format is encoded as integers with known ranges. A keyed
Feistel network permutes the integers, which are then decoded into another valid value of the same
format. Equal values get equal pseudonyms across all documents, with no lookup table or shuffle.
"""

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_to_date,
    when,
    zip_with,
)

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.llm.expressions import nested_literal, let

# Takes an array of numbers and an array of their ranges, and returns the permuted numbers.
Permute = Callable[[Column, Column], Column]

_ROUNDS = 10

# Characters are replaced within their own alphabet. Both cases of a letter have the same index.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)

# Dates are permuted among the 17 * 4297 days from 1900 to 2099.
_MIN_DATE = date(1900, 1, 1)
_ERAS, _DAYS_PER_ERA = 17, 4297
# Fewer than one key in 10**23 has a date that needs more cycle-walking steps than this.
_MAX_CYCLE_WALK_STEPS = 128
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Date formats and their regexes, in priority order: the first that parses to a valid date is used.
_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
}

# International calling codes: match the one- and two-digit codes, else fall back to three digits.
_CALLING_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list each replaced value's kind in ``pii_kinds``.

    The kinds are ``email`` (local part only), ``iban``, ``ipv4``, ``date``, ``ssn``, ``card`` and
    ``phone``. Numbers that fail a checksum or range check are left unchanged, as is all other text.
    A pseudonym depends on the key and the value, but not on separators or case. As with any random
    permutation, a value maps to itself with probability 1/N, where its format has N valid values.

    Anyone with ``key`` or access to the query plan can :func:`restore` the original values.

    All rows, including duplicates, and all columns are preserved; an existing ``pii_kinds`` column
    is overwritten. A null text stays null and has no kinds. Texts are never truncated.
    """
    return _transform_pii(docs, key, text, inverse=False)


def restore(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymize` using the same ``key``, with the same row and column handling.

    All values are recovered, though leading zeros in dates and IPv4 addresses may differ.
    """
    return _transform_pii(docs, key, text, inverse=True)


def _transform_pii(docs: DataFrame, key: str, text: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")
    secret = hashlib.sha256(key.encode()).hexdigest()
    original = col(text).cast("string")
    kind_patterns = "|".join(kind.pattern for kind in _PII_KINDS)
    # A match must not be adjacent to a letter or digit, except for a time suffix after a date.
    pii_pattern = rf"(?<![A-Za-z0-9])(?:{kind_patterns})(?=T\d\d:|[^A-Za-z0-9]|$)"

    def replace_value(value: Column) -> Column:
        replacements = (kind.replace(value, secret, inverse) for kind in _PII_KINDS)
        return coalesce(*replacements, _match_struct(None, value))

    def rewrite_text(matches: Column) -> Column:
        segments = zip_with(
            split(original, pii_pattern),
            matches.value,
            lambda a, b: concat_ws("", a, b),
        )
        new_text = when(size(matches) > 0, array_join(segments, "")).otherwise(original)
        return struct(
            new_text.alias("text"), array_compact(matches.kind).alias("kinds")
        )

    # Prefilter: every kind contains a digit or an @, which is much cheaper to check than the full regex.
    values = when(
        original.rlike("[0-9@]"), regexp_extract_all(original, lit(pii_pattern), 0)
    )
    matches = transform(coalesce(values, array().cast("array<string>")), replace_value)
    rewritten_df = docs.withColumn(
        "pii_kinds", with_pushdown_barrier(let(matches, rewrite_text))
    )
    result = col("pii_kinds")
    return rewritten_df.withColumns({text: result.text, "pii_kinds": result.kinds})


def feistel(
    numbers: Column, ranges: Column, secret: str, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to ``numbers``, where each element is below its entry in ``ranges``.

    The two halves of the Feistel network are the even and odd indices. Each round adds a keyed
    SHA-256 hash of one half to the other, modulo the ranges, so results always stay in range. With
    ``inverse``, the rounds run in reverse order and subtract instead.
    """

    def run_round(state: Column, round_num: Column, moduli: Column) -> Column:
        def shift(number: Column, index: Column, seed: Column) -> Column:
            digest = sha2(concat_ws("|", seed, index), 256)
            offset = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(
                number - offset if inverse else number + offset, moduli[index]
            ).cast("int")
            return when((index + round_num) % 2 == 0, shifted).otherwise(number)

        fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
        message = concat_ws(
            "|", lit(secret), round_num, to_json(moduli), to_json(fixed_half)
        )
        return let(
            message, lambda seed: transform(state, lambda x, i: shift(x, i, seed))
        )

    rounds = lit(sorted(range(1, _ROUNDS + 1), reverse=inverse))
    initial = numbers.cast("array<int>")
    return let(
        ranges,
        lambda moduli: aggregate(
            rounds, initial, lambda acc, r: run_round(acc, r, moduli)
        ),
    )


@dataclass(frozen=True)
class _PiiKind:
    """A PII kind and its regex. ``pseudonym`` returns null for a value that fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]

    def replace(self, value: Column, secret: str, inverse: bool) -> Column:
        permute = partial(feistel, secret=f"{secret}|{self.name}", inverse=inverse)
        replacement = when(
            value.rlike(f"^(?:{self.pattern})$"), self.pseudonym(value, permute)
        )
        return let(
            replacement, lambda x: when(x.isNotNull(), _match_struct(self.name, x))
        )


def _match_struct(kind: str | None, value: Column) -> Column:
    return struct(lit(kind).cast("string").alias("kind"), value.alias("value"))


def _permute_characters(value: Column, permute: Permute) -> Column:
    """Permute the digits and Latin letters jointly, leaving all other characters in place."""
    charset = "".join(_ALPHABETS)
    entries = [
        {"start": charset.index(alphabet) + 1, "size": len(alphabet)}
        for alphabet in _ALPHABETS
        for _ in alphabet
    ]
    alphabet_lookup = nested_literal(
        [None, *entries], "array<struct<start:int,size:int>>"
    )
    pattern = f"[{charset}]"

    def substitute(positions: Column) -> Column:
        numbers = transform(positions, lambda pos: pos - alphabet_lookup[pos].start)
        permuted = permute(
            numbers, transform(positions, lambda pos: alphabet_lookup[pos].size)
        )
        new_positions = zip_with(
            positions, permuted, lambda pos, x: alphabet_lookup[pos].start + x
        )
        return transform(new_positions, lambda pos: substring(lit(charset), pos, 1))

    characters = regexp_extract_all(value, lit(pattern), 0)
    new_chars = let(
        transform(characters, lambda c: position(c, lit(charset))), substitute
    )
    segments = zip_with(
        split(value, pattern), new_chars, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    local_part = _permute_characters(substring_index(value, "@", 1), permute)
    return concat(local_part, lit("@"), substring_index(value, "@", -1))


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    number = _permute_characters(regexp_replace(value, _CALLING_CODE, ""), permute)
    return concat(regexp_extract(value, _CALLING_CODE, 0), number)


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number, keeping the first (scheme) digit and recomputing the Luhn digit."""

    def with_check_digit(payload: Column) -> Column:
        digits = reverse(regexp_extract_all(payload, lit(r"\d"), 0)).cast("array<int>")
        doubled = nested_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], "array<int>")
        terms = transform(
            digits, lambda x, i: when(i % 2 == 0, doubled[x]).otherwise(x)
        )
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    payload = substring(value, 1, length(value) - 1)
    new_payload = concat(
        substring(payload, 1, 1), _permute_characters(substr(payload, lit(2)), permute)
    )
    return when(with_check_digit(payload) == value, let(new_payload, with_check_digit))


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the mod-97 check digits."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def with_check_digits(bban: Column) -> Column:
        chars = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        remainder = aggregate(
            chars,
            lit(0),
            lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
            % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, bban)

    new_iban = let(_permute_characters(account, permute), with_check_digits)
    return when(with_check_digits(account) == value, new_iban)


def _pseudonymize_ipv4(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, keeping each octet's digit count (0-9, 10-99 or 100-255)."""

    def lookup_by_width(octets: Column, choices: list[int]) -> Column:
        lookup = nested_literal(choices, "array<int>")
        return transform(octets, lambda octet: lookup[length(octet.cast("string")) - 1])

    def permute_octets(octets: Column) -> Column:
        lower_bounds = lookup_by_width(octets, [0, 10, 100])
        numbers = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = permute(numbers, lookup_by_width(octets, [10, 90, 156]))
        new_octets = zip_with(
            permuted, lower_bounds, lambda x, low: (x + low).cast("string")
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<int>"), permute_octets)


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize a US SSN. A valid one has no all-zero part and an area below 900, except 666."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + when(permuted[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    def permute_parts(parts: Column) -> Column:
        area = parts[0]
        numbers = array(
            area - when(area < 666, 1).otherwise(2), parts[1] - 1, parts[2] - 1
        )
        new_ssn = let(
            permute(numbers, nested_literal([898, 99, 9999], "array<int>")), format_ssn
        )
        return when((array_min(parts) > 0) & (area < 900) & (area != 666), new_ssn)

    return let(split(value, "-").cast("array<int>"), permute_parts)


def _pseudonymize_date(value: Column, permute: Permute) -> Column:
    """Pseudonymize a date, preserving whether its day of the month is after the 12th.

    This uses cycle walking (Black and Rogaway, 2002). Without it, 25/12/2020 could become
    03/04/1950, which is parsed month first and collides with the pseudonym of another date.
    """

    def parse_date(fmt: str) -> Column:
        day = when(value.rlike(f"^{_DATE_FORMATS[fmt]}$"), try_to_date(value, fmt))
        return when(day.isNotNull(), struct(day.alias("day"), lit(fmt).alias("layout")))

    def format_date(day: Column, source_fmt: Column) -> Column:
        formatted = (
            when(source_fmt == fmt, date_format(day, fmt)) for fmt in _DATE_FORMATS
        )
        return coalesce(*formatted)

    def permute_date(day: Column) -> Column:
        offset = datediff(day, lit(_MIN_DATE))
        numbers = array(floor(offset / _DAYS_PER_ERA), offset % _DAYS_PER_ERA)
        permuted = permute(
            numbers, nested_literal([_ERAS, _DAYS_PER_ERA], "array<int>")
        )
        return let(
            permuted, lambda x: date_add(lit(_MIN_DATE), x[0] * _DAYS_PER_ERA + x[1])
        )

    def cycle_walk(parsed: Column) -> Column:
        def advance(day: Column, step: Column) -> Column:
            is_done = (step > 1) & ((F.day(day) > 12) == (F.day(parsed.day) > 12))
            return when(is_done, day).otherwise(permute_date(day))

        new_date = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)), parsed.day, advance
        )
        return when(
            parsed.isNotNull(),
            let(new_date, lambda day: format_date(day, parsed.layout)),
        )

    return let(coalesce(*map(parse_date, _DATE_FORMATS)), cycle_walk)


# All quantifiers are bounded, which keeps matching linear in the length of the text.
_EMAIL = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}"
_SPACED_ACCOUNT = r" [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_PII_KINDS = (
    _PiiKind("email", _EMAIL, _pseudonymize_email),
    _PiiKind(
        "iban",
        rf"[A-Z][A-Z]\d\d(?:[A-Z\d]{{11,30}}|{_SPACED_ACCOUNT})",
        _pseudonymize_iban,
    ),
    _PiiKind("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    _PiiKind(
        "date", "|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymize_date
    ),
    _PiiKind("ssn", r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)", _pseudonymize_ssn),
    _PiiKind(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    _PiiKind(
        "phone",
        _NORTH_AMERICAN_PHONE + r"|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
)
