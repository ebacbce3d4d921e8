"""Column expressions that generate surrogate values and format them to match entity mentions."""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    split,
    str_to_map,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm import entities
from riskloom.llm.entities import ALPHABETS, GIVEN_NAMES, KEY_PREFIX, change_case

# First and last letters of caseless scripts: Hebrew, Arabic, Devanagari, Thai, Hiragana,
# Katakana, Han and Hangul.
_CASELESS_SCRIPTS = ("את", "اي", "कह", "กฮ", "ぁん", "ァン", "一鿿", "가힣")
_LETTERS_PER_SCRIPT = 20
# English ordinal suffixes by trailing digits; later entries override earlier ones.
_ORDINALS = ((r"\d", "th"), ("(?<!1)1", "st"), ("(?<!1)2", "nd"), ("(?<!1)3", "rd"))
_BLANK = "_"


def given_name_surrogates(key: str) -> Column:
    """Build a one-to-one map from each given name to another of the same script and gender."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return str_to_map(lit(",".join(map(":".join, pairs))))


def lengthen_shape(entity: Column, kind: Column, padding: int) -> Column:
    """Widen the surrogate's format for cases where the original causes too many collisions."""
    if not padding:
        return entity
    return (
        when(kind == entities.IPV4, lit("...."))
        .when(kind == entities.GIVEN_NAME, entity)
        .when(
            kind == entities.STREET,
            regexp_replace(entity, r"(?<!\d)(?=\d)", "1" * padding),
        )
        .when(
            kind == entities.EMAIL,
            concat(repeat(left(entity, lit(1)), padding), entity),
        )
        .otherwise(concat(entity, repeat(right(entity, lit(1)), padding)))
    )


def draft(shape: Column, kind: Column, seed: Column, given_names: Column) -> Column:
    """Generate a candidate surrogate in the format of ``shape``, seeded by ``seed``.

    Check digits must be set afterwards. Non-identifying parts are preserved: the top-level domain,
    first card digit, IBAN country code, access key prefix and gendered surname suffix.
    """
    prefix_len = coalesce(
        when(kind == entities.CARD, 1).when(kind == entities.IBAN, 2),
        when(
            kind == entities.SECRET,
            length(regexp_extract(shape, f"^({KEY_PREFIX})", 1)),
        ),
        lit(0),
    )
    gender_suffix_pattern = (
        "(?<=..)(ова|ева|ина|ская|ский|ов|ев|ин|ου|ος|ης|ας|ová|ska|ski)$"
    )
    suffix = (
        when(kind == entities.EMAIL, substring_index(shape, ".", -1))
        .when(kind == entities.SURNAME, regexp_extract(shape, gender_suffix_pattern, 1))
        .otherwise("")
    )
    is_hex = (kind != entities.SURNAME) & shape.rlike(r"^[\p{XDigit}:]+$")
    middle = substr(shape, prefix_len + 1, length(shape) - prefix_len - length(suffix))

    def randomize_middle(hex_only: Column) -> Column:
        return _map_chars(
            middle,
            lambda char, i: _random_similar_char(char, xxhash64(seed, i), hex_only),
        )

    return (
        when(kind == entities.GIVEN_NAME, given_names[shape])
        .when(kind == entities.IPV4, _random_ipv4_address(shape, seed))
        .otherwise(
            concat(
                left(shape, prefix_len),
                _evaluate_once(is_hex, randomize_middle),
                suffix,
            )
        )
    )


def restore_street_words(value: Column, shape: Column, kind: Column) -> Column:
    """Restore generic address words from ``shape``. House numbers never start with 0."""
    street_types = [
        entities.ENGLISH_STREETS,
        entities.FRENCH_STREETS,
        entities.SPANISH_STREETS,
    ]
    generic_pattern = "|".join(
        [
            *street_types,
            entities.GERMAN_STREETS,
            entities.STREET_PARTICLES,
            r"[NESW]\.?",
        ]
    )
    words = split(shape, f"(?<= )|(?=(?:{entities.GERMAN_STREETS}) )")
    masked_words = transform(
        words,
        lambda w: when(w.rlike(f"^(?:{generic_pattern}) ?$"), w).otherwise(_blank(w)),
    )
    char_arrays = split(array_join(masked_words, ""), ""), split(value, "")
    merged = zip_with(
        *char_arrays, lambda old, new: when(old == _BLANK, new).otherwise(old)
    )
    address = regexp_replace(array_join(merged, ""), r"(?<!\d)0", "1")
    for last_digits, suffix in _ORDINALS:
        address = regexp_replace(address, rf"(?<={last_digits})[a-z]{{2}}", suffix)
    return when(kind == entities.STREET, address).otherwise(value)


def with_check_digits(value: Column, kind: Column) -> Column:
    """Set valid check digits: Luhn for card numbers and mod-97 for IBANs."""
    card = left(value, length(value) - 1)
    doubled = _map_chars(
        reverse(card),
        lambda d, i: when(i % 2 == 0, translate(d, "123456789", "246813579")).otherwise(
            d
        ),
    )
    luhn_sum = aggregate(split(doubled, ""), lit(0), lambda acc, d: acc + d.cast("int"))

    country = left(value, lit(2))
    account = substr(value, lit(5))
    digits = _map_chars(
        concat(account, country, lit("00")), lambda c, _: conv(c, 36, 10)
    )
    mod97 = aggregate(
        split(digits, ""), lit(0), lambda acc, d: (10 * acc + d.cast("int")) % 97
    )
    return (
        when(kind == entities.CARD, concat(card, pmod(-luhn_sum, 10).cast("string")))
        .when(
            kind == entities.IBAN,
            concat(country, format_string("%02d", 98 - mod97), account),
        )
        .otherwise(value)
    )


def match_mention_format(
    surrogate: Column, entity: Column, mention: Column, kind: Column
) -> Column:
    """Format the surrogate with the mention's separators, dialling codes and capitalization."""

    def apply_grouping(char: Column, position: Column) -> Column:
        n_remaining = regexp_count(substr(mention, position + 1), lit(r"\p{Alnum}"))
        replacement = substr(surrogate, length(entity) - n_remaining + 1, lit(1))
        is_entity_char = char.rlike(r"\p{Alnum}") & (n_remaining <= length(entity))
        return when(is_entity_char, replacement).otherwise(char)

    def apply_case(char: Column, position: Column) -> Column:
        return _match_case(substr(mention, position + 1, lit(1)), char)

    grouped = concat(
        _map_chars(mention, apply_grouping), substr(surrogate, length(entity) + 1)
    )
    return (
        when(kind.isin(*entities.GROUPED_KINDS), grouped)
        .when(
            kind.isin(entities.EMAIL, entities.IPV6), _map_chars(surrogate, apply_case)
        )
        .otherwise(surrogate)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _blank(text: Column) -> Column:
    return repeat(lit(_BLANK), length(text))


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _match_case(reference: Column, char: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), change_case(char, upper=True)).otherwise(
        char
    )


def _random_similar_char(char: Column, random_int: Column, is_hex: Column) -> Column:
    """Sample a character of the same script, phonetic class and case. Punctuation is unchanged."""
    options = [when(char.rlike("[a-fA-F]") & is_hex, "abcdef")]
    options += [
        when(lit(group + group.upper()).contains(char), group) for group in ALPHABETS
    ]
    for first, last in _CASELESS_SCRIPTS:
        letters = "".join(
            chr(ord(first) + offset) for offset in range(_LETTERS_PER_SCRIPT)
        )
        options.append(when(char.between(first, last), letters))
    for script, vowels in (
        ("IsCyrillic", "аеиоу"),
        ("IsGreek", "αειου"),
        ("L", "aeiou"),
    ):
        options.append(when(char.rlike(rf"\p{{{script}}}"), vowels))
    choices = coalesce(*options, char)
    sampled = _evaluate_once(
        choices,
        lambda chars: substr(chars, pmod(random_int, length(chars)) + 1, lit(1)),
    )
    return _evaluate_once(sampled, lambda letter: _match_case(char, letter))


def _random_ipv4_address(shape: Column, seed: Column) -> Column:
    """Generate four octets with the digit counts of ``shape``; an empty octet allows any length."""
    min_values = lit([1, 1, 10, 100])
    range_sizes = lit([254, 9, 90, 155])

    def sample_octet(original: Column, position: Column) -> Column:
        n_digits = length(original)
        random_int = xxhash64(seed, position)
        return (min_values[n_digits] + pmod(random_int, range_sizes[n_digits])).cast(
            "string"
        )

    return array_join(transform(F.slice(split(shape, r"\."), 1, 4), sample_octet), ".")
