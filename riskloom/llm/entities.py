"""Detect PII with regular expressions and normalise mentions for entity resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    right,
    sort_array,
    translate,
    when,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
SSN = "ssn"
IBAN = "iban"
STREET = "street"
IPV4 = "ipv4"
IPV6 = "ipv6"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"
# Spaces and punctuation are ignored when comparing mentions of these entity types.
GROUPED_KINDS = (PHONE, CARD, SSN, IBAN)
# Compare phone numbers by their trailing digits to ignore any country or trunk code.
PHONE_DIGITS = 9

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Carmen Catherine Claire Elena Elizabeth Emily Emma "
    "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika "
    "Nathalie Olivia Patricia Petra Sabine Sarah Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques "
    "James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas "
    "Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
# Street types: English ones follow the name, German ones are suffixes, and the others precede it.
ENGLISH_STREETS = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St"
GERMAN_STREETS = r"allee|gasse|straße|strasse|str\."
FRENCH_STREETS = "avenue|boulevard|impasse|quai|[Rr]ue"
SPANISH_STREETS = "Avenida|Calle|Paseo"
STREET_PARTICLES = "de|del|des|du|la|las|los"
# Character classes whose members can be substituted for one another.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöùúûü",
    "çñ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_TITLE = "|".join(TITLES.split())
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}{1,4}"
_HOUSE = r"\d{1,5}+[A-Za-z]?"
_STREET_NAME = rf"(?: (?:(?:{STREET_PARTICLES}) ){{0,2}}{_NAME}){{1,3}}"

# Standalone pattern for each entity type. Order matters: classification uses the first match.
_SHAPES = {
    EMAIL: r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    CARD: r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    SSN: r"\d{3}-\d{2}-\d{4}",
    IPV4: rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    PHONE: r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){2,4}(?![.-]\d)"
    r"|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}|0\d(?:[ .]\d\d){4}",
    IPV6: rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}",
    IBAN: r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    STREET: rf"{_HOUSE}(?: (?:{_NAME}|[NESW]\.?|\d{{1,3}}(?:st|nd|rd|th))){{1,3}}"
    rf" (?:{ENGLISH_STREETS})"
    rf"|{_HOUSE},? (?:{FRENCH_STREETS}){_STREET_NAME}"
    rf"|(?:{SPANISH_STREETS}){_STREET_NAME},? {_HOUSE}"
    rf"|\p{{Lu}}(?=\p{{Ll}}{{5,40}}+\.? \d)\p{{Ll}}{{2,}}(?:{GERMAN_STREETS}) {_HOUSE}",
}
# Well-known access key prefixes, and keywords that precede other secrets.
KEY_PREFIX = "AIza|AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-"
_SECRET_KEYWORD = "password|passwd|pwd|secret|token|api_key|api-key|apikey"

_ACCESS_KEY = rf"(?:{KEY_PREFIX})[\w-]{{16,}}+"
# JSON web tokens, bearer tokens with a digit, and passwords inside URLs.
_WEB_CREDENTIAL = (
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    r"|(?<=Bearer )(?=[A-Za-z_~+/-]*+\d)[\w~+/-]{16,}+"
    r"|(?<=:)(?=[^\s/@]{1,128}+@)(?<=://[\w.-]{1,64}:)[^\s/@]++"
)
# After a bare colon, require a digit to avoid matching prose. Values may contain punctuation.
_ASSIGNED_SECRET = (
    rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_KEYWORD})["']? ?[=:] ?["']?)"""
    r"""(?:(?<=[="'])|(?=[^\s\d]*+\d))(?=[^\s"']{6})"""
    r"""[\w+/-]++(?:[.!@#$%^*]{1,8}+[\w+/-]++){0,16}+"""
)
_GIVEN_BEFORE_NAME = (
    rf"(?=\p{{L}}{{2,20}}+ \p{{Lu}})(?:{_GIVEN})(?= (?:\p{{Lu}}\. )?{_NAME})"
)
_MIDDLE_NAME = r"\p{Lu}(?:\.|\p{Ll}{1,12}) "
_AFTER_GIVEN_NAME_OR_TITLE = (
    rf"(?<=(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN}|(?:{_TITLE})\.?) (?:{_MIDDLE_NAME}|))"
)
_NO_TITLE = rf"(?!(?:{_TITLE})(?!\p{{L}}))"
_NAME_IN_CONTEXT = rf"(?=\p{{Lu}})(?:{_GIVEN_BEFORE_NAME}|{_AFTER_GIVEN_NAME_OR_TITLE}{_NO_TITLE}{_NAME})"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"


def mention_pattern(known_names: Column | None = None) -> Column:
    """Build a regex that matches PII mentions without their surrounding context.

    A name is only recognised next to a title or another part of a name. Pass the names already
    detected in a text as the ``known_names`` array to also match their standalone occurrences.
    """
    numeric_pattern = "|".join(_SHAPES[kind] for kind in (CARD, SSN, IPV4, PHONE))
    patterns = [_WEB_CREDENTIAL, _SHAPES[EMAIL], rf"(?=[\d+(])(?:{numeric_pattern})"]
    patterns += [_SHAPES[IPV6], _SHAPES[IBAN], _SHAPES[STREET]]
    patterns += [_ACCESS_KEY, _ASSIGNED_SECRET, _NAME_IN_CONTEXT]
    combined_pattern = lit("|".join(patterns))
    if known_names is not None:
        combined_pattern = concat_ws("|", combined_pattern, known_names)
    return concat(lit(f"{_WORD_START}(?:"), combined_pattern, lit(f"){_WORD_END}"))


def extract_names(mentions: Column) -> Column:
    """Return the distinct names in ``mentions``, sorted so each name precedes its prefixes."""
    names = F.filter(mentions, lambda mention: mention.rlike(f"^{_NAME}$"))
    return sort_array(array_distinct(names), asc=False)


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a string matched by :func:`mention_pattern`."""
    patterns = {**_SHAPES, GIVEN_NAME: _GIVEN, SURNAME: _NAME}
    cases = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in patterns.items()
    ]
    return coalesce(*cases, lit(SECRET))


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of the same entity."""
    alphanumeric = regexp_replace(mention, r"\P{Alnum}", "")
    return (
        when(kind == PHONE, right(alphanumeric, lit(PHONE_DIGITS)))
        .when(kind.isin(*GROUPED_KINDS), alphanumeric)
        .when(kind.isin(EMAIL, IPV6), change_case(mention, upper=False))
        .otherwise(mention)
    )


def change_case(text: Column, upper: bool) -> Column:
    """Convert the case of the letters in ``ALPHABETS``, preserving the text's length."""
    lower = "".join(ALPHABETS)
    return translate(
        text, *((lower, lower.upper()) if upper else (lower.upper(), lower))
    )
