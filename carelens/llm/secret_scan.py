"""Finds credentials in text.

One Aho-Corasick pass over the lower-cased text finds the keywords that every
credential starts with. Only there is the kind's regular expression tried,
anchored at the keyword. Tokens that carry a checksum are kept only if it holds.

Kinds, in the order in which equal starts are listed:

- ``assign``: a password, secret, token or API key assigned a value of 12 or more characters
- ``access``: an access key id, ``AKIA`` and 14 or more capitals and digits
- ``hex``: 16 or more lower-case hexadecimal digits
- ``checked``: a source-hosting or package-registry token whose last six characters
  are the base-62 CRC-32 of the thirty before them
- ``card``: a 16-digit payment card number, in fours or not, whose check digit holds
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.llm.memo import forget_words

KINDS = ("assign", "access", "hex", "checked", "card")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    # A run of digits starts with one of all groups of four.
    "hex": tuple(map("".join, product("0123456789abcdef", repeat=4))),
    "card": tuple(map("".join, product("0123456789", repeat=4))),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.I
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six base-62 digits that close a token with this body."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits


def luhn_holds(number: str) -> bool:
    """Whether the digits of a card number add up to a multiple of ten, every second one doubled."""
    digits = [int(d) for d in reversed(number) if d.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


_ACCEPTS = {
    "assign": lambda match: len(match[2]) >= 12,
    "access": lambda match: len(match[0]) >= 18,
    "hex": lambda match: len(match[0]) >= 16,
    "checked": lambda match: token_checksum(match[1]) == match[2],
    "card": lambda match: luhn_holds(match[0]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    kinds = {kind: frozenset(words) for kind, words in _KEYWORDS.items()}
    for word in set().union(*_KEYWORDS.values()):
        automaton.add_word(word, (tuple(kind for kind in KINDS if word in kinds[kind]), len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential by start, in code points, the end exclusive.

    Matches of one kind don't overlap: the leftmost is taken first, also when it
    is then turned down. Spans of different kinds may overlap.
    """
    # Lower-casing keeps every character's place but for this one, which becomes two.
    lowered = text.replace("İ", "i").lower()
    over = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kinds, length) in _automaton().iter(lowered):
        start = last - length + 1
        for kind in kinds:
            if start >= over[kind] and (match := _PATTERNS[kind].match(text, start)):
                over[kind] = match.end()
                if _ACCEPTS[kind](match):
                    found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def mask_secrets(text: str, mask: str = "[removed]") -> str:
    """The text with each credential, or run of overlapping ones, replaced by ``mask``."""
    kept, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join(kept) + text[at:]


def secret_spans(text: Column) -> Column:
    """The credentials in each whole text, as an array of spans; empty for a null or empty text."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), span)) for span in find_secrets(t or "")])

    return spans(text)


def masked_text(text: Column) -> Column:
    """Each text with its credentials masked; null stays null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        for texts in batches:
            yield texts.map(mask_secrets, na_action="ignore")

    return masked(text)
