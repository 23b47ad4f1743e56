"""Byte-level BPE encoding and decoding with a rank file.

An Aho-Corasick automaton over the vocabulary finds every token inside a piece
of text in one pass. Bytes are mapped to the Latin-1 characters of the same
number, since the automaton works on strings. At each place, the encoder takes the
longest token that ends there and steps back to shorter ones until one may stand
beside the token before it. Two tokens may stand side by side when merging their
joined bytes gives exactly these two, which is remembered; a sequence whose
neighbours all pass that test is the one that the merges produce. So every
beginning of a piece has one valid last token, no place is tried twice, and the
time grows with the length of the piece.

Token ids are stored as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.llm.memo import Memo

#: How text is cut before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Every white-space character before a space. Without such a pair, each space opens a new piece.
_RUNS = tuple(
    chr(c) + " "
    for c in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


class BytePairEncoder:
    """Encodes text with a table of token bytes and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._automaton = ahocorasick.Automaton()
        self._length = {rank: len(token) for token, rank in ranks.items()}
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._halves = Memo(self._last_merge)
        self._compatible = Memo(self._stay_apart)
        self._pieces = Memo(lambda piece: array("I", self.encode_piece(piece.encode())).tobytes(), limit=500_000)
        self._spaced = Memo(lambda word: self._encode_split(" " + word), limit=600_000)

    def encode(self, text: str) -> bytes:
        """Packed ids of the text; empty for an empty text."""
        if any(run in text for run in _RUNS):
            return self._encode_split(text)
        first, *rest = text.split(" ")
        return self._encode_split(first) + b"".join(map(self._spaced.__getitem__, rest))

    def _encode_split(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, found by backtracking from the longest tokens."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        fits, length = self._compatible, self._length
        last = array("i", [-1]) * (len(piece) + 1)  # the last token of what ends at each place
        for end, token in self._automaton.iter(piece.decode("latin-1")):
            if last[end + 1] < 0:
                start = end + 1 - length[token]
                if not start or fits[last[start], token]:
                    last[end + 1] = token
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        ids.reverse()
        return ids

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        Goes back through the merges that made them, the latest first. At each
        step, the two parts that touch would have to be merged after the step that
        comes next; of equal merges, the left one comes first.
        """
        left, right = pair
        following = float("inf")
        while True:
            joined = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            if joined is not None and joined < following:
                return False
            halves = self._halves[left], self._halves[right]
            if None in halves:
                return False
            made = [token if parts else -1 for token, parts in zip((left, right), halves)]
            if made == [-1, -1]:
                return True
            if made[0] > made[1]:
                following, left = left, halves[0][1]
            else:
                following, right = right + 0.5, halves[1][0]

    def _last_merge(self, token: int) -> tuple[int, ...] | None:
        """The two tokens that a token is merged from at last; () for a single byte, None if merges don't give it."""
        parts = [bytes([b]) for b in self.token_bytes[token]]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == len(self.ranks):
                return None
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[part] for part in parts) if len(parts) == 2 else ()


class TokenTable:
    """The bytes of all tokens in one row, so that many ids are looked up at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._sizes = np.zeros(max(ranks.values(), default=-1) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        tokens = np.frombuffer(ids, dtype="<u4")
        return b"".join(self._join(tokens[at : at + 65_536]) for at in range(0, len(tokens), 65_536))

    def _join(self, tokens: np.ndarray) -> bytes:
        sizes = self._sizes[tokens]
        ends = np.cumsum(sizes)
        return self._bytes[np.repeat(self._starts[tokens] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoder(rank_file: str) -> BytePairEncoder:
    """The encoder of a rank file, once per worker process."""
    return BytePairEncoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def load_token_table(rank_file: str) -> TokenTable:
    """What decoding needs of a rank file, once per worker process."""
    return TokenTable(read_ranks(rank_file))


def encode_text(text: Column, rank_file: str) -> Column:
    """Packed token ids of each whole text, as binary; a null or empty text has none.

    Special-token strings inside a text are ordinary text. ``rank_file`` must be
    readable under the same path on every machine.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(rank_file)
        for texts in batches:
            yield texts.map(lambda t: encoder.encode(t or ""))

    return encode(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = load_token_table(rank_file)
        for packed in batches:
            yield packed.map(lambda p: table.decode(p or b""))

    return decode(ids)
