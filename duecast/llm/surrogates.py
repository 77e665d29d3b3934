"""Spark expressions that generate synthetic surrogates for PII.

Each mention has a ``surface`` form (the original text) and a normalised ``value`` shared by all its
variants. The surrogate is derived from a keyed hash of the value, then formatted like each mention.
"""

import hashlib
import hmac
import string
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    initcap,
    left,
    length,
    lit,
    lower,
    ltrim,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from duecast.llm import pii_patterns as patterns
from duecast.llm.columns import let

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\d": string.digits,
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХ",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфх",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΤΥΦΧΨΩ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4E40))),
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
_HEX_ALPHABETS = {r"\d": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
# Consonants and vowels for surnames, chosen so that they cannot form a gendered suffix.
_SYLLABLES = {
    r"\p{IsCyrillic}": ["бгджзлмпрт", "аеиоу"],
    r"\p{IsGreek}": ["βγδζκλμνπρτ", "ειοω"],
    ".": ["bdfgklmnprstvz", "aeiou"],
}
_DIGITS_ONLY_KINDS = ("card", "ssn", "phone")
_NAME_KINDS = ("given", "surname")


def _case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _seeded_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, pos), num_choices).cast("int")


def _pick_character(alphabet: Column, seed: Column, pos: Column) -> Column:
    return let(
        alphabet,
        lambda chars: substr(
            chars, _seeded_index(seed, pos, length(chars)) + 1, lit(1)
        ),
    )


def _scramble(
    value: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def replace_character(character: Column, pos: Column) -> Column:
        alphabet = _case_when(
            (character.rlike(regex), chars) for regex, chars in alphabets.items()
        )
        return coalesce(_pick_character(alphabet, seed, pos), character)

    return _map_characters(value, replace_character)


def _scramble_after(prefix_pattern: str, value: Column, seed: Column) -> Column:
    pattern = f"^({prefix_pattern})(.*)"
    prefix, rest = (regexp_extract(value, pattern, group) for group in (1, 2))
    return concat(prefix, _scramble(rest, seed))


def _luhn_sum(digits: Column) -> Column:
    def to_luhn_term(digit: Column, pos: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(pos % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _card_surrogate(value: Column, seed: Column) -> Column:
    """Generate a card number that preserves the original's network digit and Luhn validity."""

    def append_check_digit(body: Column) -> Column:
        check_digit = pmod(_luhn_sum(value) - _luhn_sum(concat(body, lit("0"))), 10)
        return concat(body, check_digit.cast("string"))

    return let(
        _scramble_after(".", left(value, length(value) - 1), seed), append_check_digit
    )


def _ipv4_surrogate(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an address with the same octet lengths, or any octets after repeated collisions."""

    def replace_octet(octet: Column, pos: Column) -> Column:
        if attempt > 2:
            return _seeded_index(seed, pos, 256)
        low, num_choices = (
            lit(row)[length(octet) - 1] for row in ([1, 10, 100], [9, 90, 155])
        )
        return low + _seeded_index(seed, pos, num_choices)

    return array_join(
        transform(split(value, r"\."), replace_octet).cast("array<string>"), "."
    )


def _email_surrogate(
    value: Column, seed: Column, key: str, extra_length: int
) -> Column:
    """Generate an email address, mapping each domain consistently and preserving the TLD."""
    local_part, domain, tld = (
        regexp_extract(value, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
    )
    local_part = concat(repeat(left(local_part, lit(1)), extra_length), local_part)
    new_domain = let(
        keyed_hash(key, domain), lambda domain_seed: _scramble(domain, domain_seed)
    )
    return concat(_scramble(local_part, seed), new_domain, tld)


def _surname_surrogate(stem: Column, seed: Column, extra_length: int) -> Column:
    """Generate a surname of alternating consonants and vowels in the same script as ``stem``."""
    letters = _case_when(
        (stem.rlike(script), lit(chars)) for script, chars in _SYLLABLES.items()
    )
    template = concat(stem, lit("?" * extra_length))
    return _map_characters(
        template, lambda _, pos: _pick_character(letters[pos % 2], seed, pos)
    )


def _given_name_surrogate(value: Column, key: str) -> Column:
    """Map a given name to the next name of the same script and gender in a keyed cyclic order.

    The mapping is one-to-one, and no name maps to itself.
    """
    successors = {}
    for names in patterns.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return create_map(*(lit(name.lower()) for name in chain(*successors.items())))[
        value
    ]


def keyed_hash(key: str, *columns: Column) -> Column:
    """Return a hash of the columns that cannot be computed without ``key``."""
    inner, outer = (
        lit(hashlib.sha256(f"{pad}{key}".encode()).hexdigest()) for pad in "io"
    )
    return sha2(concat(outer, sha2(concat_ws("\0", inner, *columns), 256)), 256)


def classify_mention(surface: Column) -> Column:
    """Return the PII kind of a mention, or of a single word in a person's name."""
    patterns_by_kind = {
        **patterns.IDENTIFIER_PATTERNS,
        **patterns.NUMBER_PATTERNS,
        "title": patterns.TITLE_PATTERN,
        "given": patterns.GIVEN_NAME_PATTERN,
        "surname": patterns.NAME_PATTERN,
    }
    cases = (
        (surface.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns_by_kind.items()
    )
    return _case_when(cases).otherwise("secret")


def normalize_mention(kind: Column, surface: Column) -> Column:
    """Return a mention's canonical value, ignoring separators, case and gendered suffixes."""
    return (
        when(
            kind.isin(*_DIGITS_ONLY_KINDS), regexp_replace(surface, r"^\+1|[^\d+]", "")
        )
        .when(kind == "iban", replace(surface, lit(" ")))
        .when(
            kind == "surname",
            regexp_replace(lower(surface), patterns.GENDERED_ENDING, ""),
        )
        .when(kind == "secret", surface)
        .otherwise(lower(surface))
    )


def generate_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a surrogate for a normalised value.

    Each attempt uses a new seed, and later attempts produce longer surnames and email addresses.
    """

    def generate_from_seed(seed: Column) -> Column:
        is_hex = (kind == "ipv6") | ((kind == "secret") & value.rlike(r"^\p{XDigit}+$"))
        return (
            when(kind == "given", _given_name_surrogate(value, key))
            .when(kind == "surname", _surname_surrogate(value, seed, attempt // 2))
            .when(kind == "email", _email_surrogate(value, seed, key, attempt // 4))
            .when(kind == "ipv4", _ipv4_surrogate(value, seed, attempt))
            .when(kind == "card", _card_surrogate(value, seed))
            .when(kind == "iban", _scramble_after("..", value, seed))
            .when(is_hex, _scramble(value, seed, _HEX_ALPHABETS))
            .otherwise(
                _scramble_after(rf"\+\d\d|{patterns.KEY_PREFIX_PATTERN}|", value, seed)
            )
        )

    return let(keyed_hash(key, kind, value, lit(attempt)), generate_from_seed)


def apply_mention_format(surface: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators, case and gendered suffix of the original mention."""

    def apply_layout(symbols: Column) -> Column:
        """Replace letters and digits from the right, preserving any leading country code."""

        def replace_character(character: Column, pos: Column) -> Column:
            pos_from_end = regexp_count(substr(surface, pos + 1), lit(r"\w"))
            should_replace = character.rlike(r"\w") & (pos_from_end <= length(symbols))
            return when(
                should_replace, substr(symbols, -pos_from_end, lit(1))
            ).otherwise(character)

        return _map_characters(surface, replace_character)

    suffix = when(
        kind == "surname", regexp_extract(surface, patterns.GENDERED_ENDING, 1)
    )
    return (
        when(
            kind.isin(*_DIGITS_ONLY_KINDS, "iban"),
            apply_layout(ltrim(surrogate, lit("+"))),
        )
        .when(kind.isin(*_NAME_KINDS), concat_ws("", initcap(surrogate), suffix))
        .when(surface == upper(surface), upper(surrogate))
        .otherwise(surrogate)
    )
