"""Packs tokenised documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut. Pieces are placed by the sum-of-squares rule: among the sequences
with room, and a new one, take the choice after which the squared counts of open
sequences per remaining gap add up to the least. That keeps gaps of many sizes
open, so later pieces find one that fits.

Each task packs the pieces of its own partition, longest first, and holds only
its open sequences. Sequences aren't shared between tasks; with ``PIECES_PER_TASK``
pieces in each, that costs a fraction of a per cent of the space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.tokens import load_word_encoder

SEQUENCE_LENGTH = 2048
PIECES_PER_TASK = 50_000


def token_pieces(text: Column, tokenizer_file: str, closing_id: int = 0, length: int = SEQUENCE_LENGTH) -> Column:
    """The pieces of each whole text: an array of (piece, start, ids), ids packed as binary.

    A document is its token ids and ``closing_id``; a null or empty text is the
    closing id alone. ``start`` is the number of its ids before the piece.
    """

    @F.pandas_udf("array<struct<piece:int,start:long,ids:binary>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_word_encoder(tokenizer_file)
        closing = closing_id.to_bytes(4, "little")

        def cut(text: str | None) -> list[dict]:
            ids = encoder.encode(text or "") + closing
            starts = range(0, len(ids) // 4, length)
            return [{"piece": i, "start": s, "ids": ids[4 * s : 4 * (s + length)]} for i, s in enumerate(starts)]

        for texts in batches:
            yield texts.map(cut)

    return pieces(text)


class SumOfSquares:
    """Places pieces one at a time into sequences of ``length`` tokens."""

    def __init__(self, length: int = SEQUENCE_LENGTH):
        self.length = length
        self.sequences = 0
        self._open: list[list[int]] = [[] for _ in range(length)]  # sequences by gap
        self._count = np.zeros(length + 1, dtype=np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of 1 to ``length`` tokens, and the piece's offset there."""
        # Moving a sequence from gap g to gap r changes the sum by 2 * (count[r] - count[g] + 1),
        # and by 1 - 2 * count[g] if it is then full; a new one adds 2 * count[r] + 1.
        before = self._count[size : self.length]
        after = self._count[: self.length - size]
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if len(before) and before[0]:
            change[0] = 1 - 2 * before[0]
        rest = self.length - size
        best = int(change.argmin()) if len(change) else rest
        if best < rest and change[best] <= (2 * self._count[rest] + 1):
            gap = best + size
            sequence = self._open[gap].pop()
            self._count[gap] -= 1
        else:
            best, gap, sequence = rest, self.length, self.sequences
            self.sequences += 1
        if best:
            self._open[best].append(sequence)
            self._count[best] += 1
        return sequence, self.length - gap


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` column of 1 to ``length`` tokens.

    All other columns pass through; those named ``sequence_id`` or ``offset`` are
    replaced. Keep payloads out and join them later: only the lengths matter here.
    The pieces are counted first, so give rows that are cheap to read twice. Pieces
    are dealt to tasks and ordered there by their own values, so a task that runs
    again, or the same pieces in another order, get the same places.
    """
    pieces = pieces.drop("sequence_id", "offset")
    others = [c for c in pieces.columns if c != "length"]
    tasks = -(-pieces.count() // pieces_per_task) or 1
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, first = SumOfSquares(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [packer.place(size) for size in batch["length"]]
            yield batch.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    return pieces.repartition(tasks, *pieces.columns).sortWithinPartitions(F.desc("length"), *others).mapInPandas(place, schema)
