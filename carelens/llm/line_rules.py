"""Cleans documents line by line and rejects those that lose too much text.

A line goes if it is mostly symbols or capitals, says one word over and over, is
a row of menu entries, a short menu or button label without punctuation, or a
known boilerplate phrase. A document is rejected if the lines that went, or that
repeat an earlier line, hold more than half of its text, or if the document as a
whole has too few words or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.llm.memo import forget_words

#: A document with fewer words is rejected.
LEAST_WORDS = 50
#: The most per cent of words that may stand in repeated three-word windows.
MOST_REPEATED = 50
#: The most that lines taken out may hold of a document's text.
MOST_LOST = 0.5

REPORT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double, clean_text string"
)

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Wording of notices and page furniture, in lower case.
_BOILERPLATE = re.compile(
    r"all rights reserved|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie (?:policy|settings)|"
    r"accept (?:all )?cookies|licen[sc]ed under|subscribe to our newsletter|click here|enable javascript|"
    r"lorem ipsum|powered by|skip to (?:main )?content"
)
_NAVIGATION = re.compile(r"\s(?:\||»|›|>|·|•)\s")
_PUNCTUATION = re.compile(r"[.!?,;:…。！？]")


def line_passes(line: str) -> bool:
    """Whether a line reads as text. Lines without a word pass: they carry nothing."""
    words = line.split()
    if not words:
        return True
    size = sum(map(len, words))
    if len(_SYMBOLS.findall(line)) > 0.1 * size:
        return False
    if len(words) >= 3 and len(_NAVIGATION.findall(line)) >= len(words) / 3:
        return False
    if len(words) >= 5 and line.isupper():
        return False
    if len(words) >= 10 and len(set(words)) * 5 < len(words) ** 0.75:
        return False
    if len(words) <= 5 and not _PUNCTUATION.search(line):
        return False
    return not (len(words) <= 60 and _BOILERPLATE.search(line.lower()))


def repeated_window_words(words: list, size: int = 3) -> int:
    """Words that stand in a window of ``size`` words found twice or more, the first one included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + size - max(at, upto)
            upto = at + size
    return covered


def judge(text: str) -> tuple:
    """The report on one document; see ``quality_report``."""
    words = _WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = lost = 0
    clean = []
    for line in text.split("\n"):
        if has_word := bool(_WORD.search(line)):
            repeated = line in seen
            repeated_lines += repeated
            seen.add(line)
        if has_word and (repeated or not line_passes(line)):
            lost += len(line)
        else:
            clean.append(line)
    repeat_words = repeated_window_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeat_words > MOST_REPEATED * len(words)
    share = lost / len(text) if text else 0.0
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOLS.findall(text)),
        repeated_lines,
        repeat_words,
        failed,
        not failed and share <= MOST_LOST,
        share,
        "\n".join(clean),
    )


def quality_report(text: Column) -> Column:
    """A struct on each whole text; a null text counts as empty, which is rejected.

    Words are what spaces, tabs and line breaks separate. ``n_words`` and
    ``word_chars`` count them and their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words``
    the words in repeated three-word windows. ``base_failed`` says that the
    document is too short or too repetitive, ``kept`` that it is kept,
    ``lost_share`` what part of the text the failed lines hold, and ``clean_text``
    is the text without them.
    """

    @F.pandas_udf(REPORT_TYPE)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_words()
        names = [field.split()[0] for field in REPORT_TYPE.split(", ")]
        for texts in batches:
            yield pd.DataFrame([judge(t or "") for t in texts], columns=names)

    return report(text)


def kept_text(text: Column) -> Column:
    """The text without its failed lines, or null if the document is rejected."""

    @F.pandas_udf("string")
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        def of(text: str | None) -> str | None:
            *_, keep, _, clean = judge(text or "")
            return clean if keep else None

        for texts in batches:
            yield texts.map(of)

    return kept(text)
