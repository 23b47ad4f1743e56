"""Groups the spelling variants of a corpus's words around their most common form.

Two words are near if one inserted, deleted or replaced letter makes one of the
other. Instead of comparing words, each word's possible edits are made and looked
up. First in Bloom filters of the vocabulary, one for each word length, that every
task holds: they turn away nearly all edits that aren't words. The few others go
to an exact join with the vocabulary, which removes false positives.

The edits are never spelled out for the look-up. A word's hash is a sum over its
letters, so a whole batch's edited hashes come from a few array operations.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.memo import forget_words
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

#: A word is an unbroken run of these; A-Z are lower-cased.
_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint64)

#: Bits of filter for each word, and the most that all filters may take together. Beyond that they
#: let more edits through to the join, which is exact all the same.
BITS_PER_WORD, MOST_FILTER_BYTES = 16, 64 << 20
_BASE = 0x9E3779B97F4A7C15


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all whole texts; null texts have none."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(_WORD.findall(text or ""))
            yield pd.DataFrame({"word": [word.translate(_LOWER) for word in counts], "n": list(counts.values())})

    partial = documents.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    """What the letter at each place is multiplied with in a word's hash."""
    return np.array([pow(_BASE, place + 1, 1 << 64) for place in range(length)], dtype=np.uint64)


def _letters(words: np.ndarray) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return words.astype(str).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _slots(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter for each hash, and the four bits there."""
    h = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    bits = np.zeros_like(h)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return (h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    for length, group in words.groupby(words.str.len()):
        yield int(length), group.to_numpy()


def build_filters(vocabulary: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length, ``most_bytes`` at most together."""
    sizes = dict(vocabulary.groupBy(F.char_length("word")).count().collect())  # a row per length
    bits = min(BITS_PER_WORD, 8 * most_bytes / max(1, sum(sizes.values())))
    blocks = {length: min(1 + int(count * bits / 64), 2**32 - 1) for length, count in sizes.items()}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in _by_length(batch["word"]):
                block, mask = _slots(_letters(words) @ _powers(length), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": mask.view(np.int64)})

    marks = vocabulary.select("word").mapInPandas(placed, "length int, block long, bits long")
    table = marks.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length_of, block_of, bits_of = (table[name].to_numpy() for name in ("length", "block", "bits"))
    filters = {length: np.zeros(count, dtype=np.uint64) for length, count in blocks.items()}
    for length, content in filters.items():
        rows = length_of == length
        content[block_of[rows]] = bits_of[rows].view(np.uint64)
    return filters


def probable_edits(words: np.ndarray, length: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """(word, edit) for edits that pass the filters, of words with one ``length``.

    Of two near words, one side is enough: the longer one drops a letter, or the
    one with the lesser letter takes the greater.
    """
    letters, powers = _letters(words), _powers(length)
    hashes = letters @ powers

    def passing(edited: np.ndarray, content: np.ndarray) -> np.ndarray:
        block, mask = _slots(edited, len(content))
        return content[block] & mask == mask

    if (same := filters.get(length)) is not None:
        for place in range(length):
            old = letters[:, place, None]
            found = passing(hashes[:, None] + (_LETTERS - old) * powers[place], same) & (_LETTERS > old)
            for row, letter in zip(*found.nonzero()):
                word = words[row]
                yield word, word[:place] + chr(_LETTERS[letter]) + word[place + 1 :]
    if (shorter := filters.get(length - 1)) is not None:
        before = np.zeros(len(words), dtype=np.uint64)
        after = letters[:, 1:] @ powers[:-1]  # the letters behind the gap, each moved up by one
        for place in range(length):
            found = passing(before + after, shorter)
            if place:  # of equal letters in a row, the first stands for all
                found &= letters[:, place] != letters[:, place - 1]
            for row in found.nonzero()[0]:
                yield words[row], words[row][:place] + words[row][place + 1 :]
            before += letters[:, place] * powers[place]
            if place + 1 < length:
                after -= letters[:, place + 1] * powers[place]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that one edit parts, both ways round."""
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(build_filters(vocabulary))

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = dict(zip(batch["word"], batch["n"]))
            for length, words in _by_length(batch["word"]):
                for start in range(0, len(words), 2000):  # bounds the arrays of edits
                    edits = list(probable_edits(words[start : start + 2000], length, filters.value))
                    found = pd.DataFrame(edits, columns=["word", "near"], dtype=object)
                    yield found.assign(n=found["word"].map(counts).astype("int64"))

    edits = vocabulary.select("word", "n").mapInPandas(probed, "word string, near string, n long")
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = write_and_reload(edits.join(known, "near").select("word", "n", "near", "near_n"), fresh_path(spark, "near_words"))
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Chains must not be closed.

    Each step doubles how far every word has come, so the steps are few.
    """
    spark = forms.sparkSession
    steps = write_and_reload(forms.select("word", F.col("form").alias("root")), fresh_path(spark, "word_forms"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved = write_and_reload(moved, fresh_path(spark, "word_forms"))
        if moved.where("further is not null").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", "root")


def spelling_variants(counts: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n) that is long and frequent enough.

    ``form`` is the near word with the largest count, the first in code-point
    order of equals, if it is at least ``least_ratio`` times as frequent; else
    null. ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts the near words. Null words are left out.
    """
    if least_ratio < 2:
        raise ValueError("forms could follow each other in a circle")
    frequent = counts.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n")
    vocabulary = write_and_reload(frequent, fresh_path(counts.sparkSession, "vocabulary"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= least_ratio * F.col("n")
    formed = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    formed = write_and_reload(formed, fresh_path(counts.sparkSession, "spelling"))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
