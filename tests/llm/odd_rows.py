"""Synthetic rows covering edge cases found in real-world corpora."""

import re
import string

LONG_TEXT = " ".join(f"word{n % 977}" for n in range(60_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One plain sentence."),
    (4, "One plain sentence."),
    (None, "A row without an id."),
    (-(2**63), "Ünï cödé 文字 \U0001f600 \x00"),
    (2**63 - 1, LONG_TEXT),
]

CLASHING_COLUMNS = (
    "row node content fingerprint score scores piece length place kind text_key item_id _salt "
    "`a.b`".split()
)


def deduplicate_rows(rows):
    """Remove duplicate rows, preserving order."""
    return list(dict.fromkeys(rows))


def folded(text):
    """Lowercase the ASCII letters in ``text``, treating null as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(text):
    """Lowercase the ASCII letters in ``text`` and split it on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", folded(text))
