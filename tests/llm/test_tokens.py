"""Byte-pair codes, token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import random
from array import array
from itertools import groupby
from types import SimpleNamespace

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import byte_pairs, packing, token_counts, tokens

#: Pieces that meet in random texts: contractions, rare white space, marks, scripts, special tokens.
PARTS = [*"ab1 \n\t'²½_-é́　\x1c\x85\x00İΣß日🙂", "  ", "'s", "don't", "<|endoftext|>", "x" * 70]


def random_texts(count: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def word_file(tokenizers_dir):
    return f"{tokenizers_dir}/word_bpe_49k.json"


def test_byte_pair_codes_are_those_of_the_library(spark, odd_documents, odd_rows, no_documents, tokenizers_dir):
    ranks = f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"
    encoder = byte_pairs.load_encoder(ranks)
    library = tiktoken.Encoding(
        "same", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={}
    )
    for text in random_texts(3000) + ["ab" * 20_000]:
        assert encoder.encode(text) == array("I", library.encode_ordinary(text)).tobytes(), text[:80]

    def codes(documents):
        ids = byte_pairs.encode_text(F.col("text"), ranks)
        frame = documents.select("text", ids.alias("ids"))
        return frame.withColumn("back", byte_pairs.decode_ids(F.col("ids"), ranks)).collect()

    found = codes(odd_documents)
    assert len(found) == len(odd_rows)
    assert all(bytes(row.back).decode() == (row.text or "") for row in found)
    assert codes(no_documents) == []


def test_word_encoder_gives_the_library_ids(word_file):
    library, encoder = Tokenizer.from_file(word_file), tokens.load_word_encoder(word_file)
    for text in random_texts(3000):
        assert encoder.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_chunked_counts_equal_whole_counts(odd_documents, odd_rows, word_file):
    library = Tokenizer.from_file(word_file)
    whole = {text: len(library.encode(text or "", add_special_tokens=False).ids) for _, text, *_ in odd_rows}
    for text in [" ".join(random_texts(200)), "ab cd  " * 500, "x" * 900 + " y" * 900]:
        for chunk, overlap in ((40, 5), (300, 20), (2000, 100)):
            expected = len(library.encode(text, add_special_tokens=False).ids)
            assert token_counts.count_by_chunks(library, text, chunk, overlap) == expected
    for chunk in (1000, token_counts.CHUNK):
        counted = odd_documents.select("text", token_counts.token_count(F.col("text"), word_file, chunk).alias("n"))
        assert all(row.n == whole[row.text] for row in counted.collect())


def test_pieces_are_packed_without_gaps_or_loss(spark, odd_documents, no_documents, word_file):
    cut = odd_documents.select(F.explode(packing.token_pieces(F.col("text"), word_file)).alias("cut"))
    pieces = cut.select("cut.piece", "cut.start", F.expr("length(cut.ids) div 4").alias("length"))
    packed = packing.pack(pieces).collect()
    assert sorted(row[:3] for row in packed) == sorted(map(tuple, pieces.collect()))
    assert packing.pack(pieces.where("false")).collect() == []
    assert all(row.start == packing.SEQUENCE_LENGTH * row.piece for row in packed)
    for _, rows in groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for row in rows:
            assert row.offset == at
            at += row.length
        assert at <= packing.SEQUENCE_LENGTH


def test_packing_wastes_little_space(spark):
    draw = random.Random(3)
    sizes = [min(2048, int(draw.lognormvariate(6, 1)) + 1) for _ in range(6000)]
    pieces = spark.createDataFrame([(size,) for size in sizes], "length long")
    packed = packing.pack(pieces, pieces_per_task=3000)
    assert packed.select("sequence_id").distinct().count() <= 1.02 * sum(sizes) / 2048 + 2


def test_places_do_not_depend_on_the_order_of_pieces(spark):
    draw = random.Random(5)
    rows = [(doc, draw.choice((100, 700, 1500))) for doc in range(3000)]
    first, second = (
        sorted(map(tuple, packing.pack(spark.createDataFrame(order, "doc_id long, length long").repartition(parts), pieces_per_task=1000).collect()))
        for order, parts in ((rows, 3), (rows[::-1], 5))
    )
    assert first == second


def test_work_on_texts_without_white_space_follows_their_length():
    class Letters:
        """Stands in for a tokenizer: a token per character, counting what it is given."""

        given = 0

        def encode(self, text, add_special_tokens):
            self.given += len(text)
            return SimpleNamespace(offsets=[(at, at + 1) for at, c in enumerate(text) if c != " "])

    for text in ("x" * 400_000, "x" * 100_000 + " " + "y" * 300_000, "x " * 50_000 + "y" * 300_000):
        letters = Letters()
        assert token_counts.count_by_chunks(letters, text, 5000, 200) == len(text) - text.count(" ")
        assert letters.given < 4 * len(text)


def test_neighbours_are_those_that_merging_keeps(tokenizers_dir):
    encoder = byte_pairs.load_encoder(f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken")
    draw = random.Random(6)
    for left, right in [(draw.choice((i, draw.randrange(50_000))), i) for i in range(0, 50_000, 25)]:
        parts = [bytes([b]) for b in encoder.token_bytes[left] + encoder.token_bytes[right]]
        while pairs := [(encoder.ranks[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in encoder.ranks]:
            _, at = min(pairs)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        expected = parts == [encoder.token_bytes[left], encoder.token_bytes[right]]
        assert encoder._stay_apart((left, right)) == expected
