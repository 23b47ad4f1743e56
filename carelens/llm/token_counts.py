"""Counts the tokens of whole documents, huge ones piece by piece.

A document over ``CHUNK`` characters is encoded in overlapping chunks with
character offsets. Two neighbouring chunks are spliced at a stable boundary: a
place in their overlap where a word starts after white space and both encodings
start a token. No token reaches over it, so what one chunk says before it and the
other after it is what the whole text gives. If an overlap has no such place, it
is doubled, up to the whole rest of the document. Memory is bound by the chunk,
not by the document, unless a text has no white space at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm.tokens import load_word_encoder

#: Characters in a chunk, and in the first overlap tried.
CHUNK, OVERLAP = 50_000, 200


def _starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of text[begin:end] start, in the whole text."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in encoding.offsets]


def _stable_boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """The last place in text[begin:end] at which both encodings can be parted."""
    common = set(right).intersection(left[bisect_left(left, begin) :])
    return max(
        (at for at in common if begin < at < end and text[at - 1] in " \t\r\n" and not text[at].isspace()), default=None
    )


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, from encodings of overlapping chunks."""
    count, begin, end = 0, 0, min(chunk, len(text))
    starts = _starts(tokenizer, text, begin, end)
    while end < len(text):
        space = max(text.rfind(c, begin + 1, end) for c in " \t\r\n")
        width = max(overlap, 2 * (end - space)) if space > 0 else end - begin
        while True:
            width = min(width, end - begin)
            if space < 0:  # nowhere to part: the chunk doubles, so the work stays in proportion to the text
                end = min(2 * end - begin, len(text))
                starts = _starts(tokenizer, text, begin, end)
                break
            following = min(max(end, end - width + chunk), len(text))
            fresh = _starts(tokenizer, text, end - width, following)
            at = _stable_boundary(text, starts, fresh, end - width, end)
            if at is not None:
                count += bisect_left(starts, at)
                begin, end, starts = at, following, fresh[bisect_left(fresh, at) :]
                break
            space, width = (space, 2 * width) if width < end - begin else (-1, width)
    return count + len(starts)


def token_count(text: Column, tokenizer_file: str, chunk: int = CHUNK) -> Column:
    """The tokens of each whole text without begin or end tokens; 0 for a null or empty text.

    Special-token strings inside a text count as the library's default has it: as
    one token. ``tokenizer_file`` must be readable under the same path on every machine.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_word_encoder(tokenizer_file)

        def of(text: str | None) -> int:
            if text and len(text) > chunk:
                return count_by_chunks(encoder.tokenizer, text, chunk)
            return len(encoder.encode(text or "")) // 4

        for texts in batches:
            yield texts.map(of).astype("int64")

    return count(text)
