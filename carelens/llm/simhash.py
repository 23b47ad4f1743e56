"""Finds near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the text's shingle
hashes, so texts that share most shingles differ in few bits. To find all pairs
within ``distance`` bits without comparing everything, the bits are split into
``blocks``: a pair that close agrees on at least ``blocks - distance`` of them.
Each fingerprint is filed under every choice of that many blocks, fingerprints in
one file are joined, and the true distance is checked in the join.

Equal texts are one fingerprint before that, however many they are, and a
fingerprint has a bounded number of others within a few bits, so no group of
copies makes the pairs grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.memo import forget_words
from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

BITS = 64
#: Seed of the shingle hashes.
SEED = 42


def simhash(text: str, shingle: int = 5) -> int:
    """The fingerprint as a signed integer; 0 for a text without words.

    A-Z are lower-cased; words are what ASCII white space separates. A text of
    fewer than ``shingle`` words is one shingle. A bit is set if it is in more
    than half of the hashes, repeated shingles counted each time.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=len(shingles))
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):  # keeps a huge text's bits from filling the memory
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The SimHash of each whole text as a long; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        for texts in batches:
            yield texts.map(lambda t: simhash(t or "", shingle)).astype("int64")

    return of(text)


def close_pairs(prints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (a, b), a < b, of distinct longs in column ``fingerprint`` within ``distance`` bits."""
    if not 0 <= distance < blocks <= BITS:
        raise ValueError("the distance must be less than the number of blocks")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) - ((1 << BITS) if b == BITS else 0) for a, b in zip(edges, edges[1:])]
    chosen = [reduce(int.__or__, choice) for choice in combinations(masks, blocks - distance)]
    filed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in chosen))).alias("choice", "bits"),
    )
    a, b = filed.alias("a"), filed.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    same_file = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
    return (
        a.join(b, same_file & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, distance: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row: the least id reachable over links of ``distance`` bits or fewer.

    Rows with equal fingerprints are linked, those without words too. Null texts
    count as empty; a null id is never a component's least unless it has no other.
    Other columns are ignored. Repeated rows come back as often as they are given.
    """
    spark = documents.sparkSession
    prints = write_and_reload(
        documents.select(F.col(id_column), fingerprint(F.col(text_column), shingle).alias("fingerprint")),
        fresh_path(spark, "simhash"),
    )
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    roots = connected_components(close_pairs(distinct, distance)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = placed.join(components, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")
