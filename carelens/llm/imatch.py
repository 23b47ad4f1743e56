"""I-Match fingerprints: hashes of the terms that a text shares with neither all nor none of the others.

The lexicon holds the terms whose share of distinct texts lies in a band: terms that
nearly every text has say nothing, and the rarest are noise. Copies count once, so
a text's terms stay telling however often it is repeated. A text's terms in the
lexicon, or all of them if none is there, are made distinct and sorted; then each of a number of random parts
of the lexicon gives one hash of those that it holds. Parts come in several
densities, so that texts of any length have some parts that hold a few of their
terms. One changed term alters only the parts that hold it.

Everything is made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least and most share of distinct texts that hold a term of the lexicon.
BAND = (1 / 5000, 1 / 20)
#: Beside the whole lexicon, so many series of parts: the first of a series holds a
#: random quarter of the lexicon, and each further one a quarter of the part before it.
#: The last holds few terms even of the longest text that a string can hold.
SERIES, DEPTH = 8, 14
#: Only parts that hold at most so many of a text's terms count for the likeness.
TELLING = 4


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms, which are its lower-cased runs of letters and digits, sorted."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.transform(F.array_remove(F.array_distinct(words), ""), lambda word: F.xxhash64(word)))


def _table(members: list[int], size: int) -> bytes:
    """Cells of eight bytes, with each member in one of the two that its hash names; free ones repeat a member."""
    cells: list[int | None] = [None] * size
    for term in members:
        cell = term % size
        for _ in range(500):
            cells[cell], term = term, cells[cell]
            if term is None:
                break
            cell = term % size + (term >> 32) % size - cell  # the other of its two
        else:
            return _table(members, 2 * size + 1)
    return b"".join((members[0] if term is None else term).to_bytes(8, "big", signed=True) for term in cells)


def build_lexicon(documents: DataFrame, text_column: str = "text", band: tuple[float, float] = BAND) -> bytes:
    """A table of the hashes of exactly the terms within the band, counted over all distinct texts.

    They reach the driver. However many texts there are, there are at most as many
    such terms as a text has on average, divided by the band's lower end.
    """
    text = F.coalesce(text_column, F.lit(""))
    total = documents.select(F.xxhash64(text)).distinct().count()
    distinct = documents.groupBy(F.xxhash64(text)).agg(F.first(text).alias("text"))
    counts = distinct.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    within = counts.where(F.col("count").between(band[0] * total, max(1, band[1] * total)))
    members = [row.term for row in within.select("term").collect()]
    return _table(members, 5 * len(members) // 2 + 1) if members else b""


def fingerprint(text: Column, lexicon: bytes) -> Column:
    """Arrays of (size, hash) of parts: the whole lexicon, then each series; equal texts have equal ones.

    A null text counts as empty. A series ends with the first part that holds none
    of the text's terms, as those after it hold none either.
    """
    size = max(1, len(lexicon) // 8)

    def known(held: Column) -> Column:
        def is_in(table: Column, term: Column) -> Column:
            cells = (F.pmod(place, F.lit(size)).cast("int") * 8 + 1 for place in (term, F.shiftright(term, 32)))
            return F.unhex(F.lpad(F.hex(term), 16, "0")).isin(*(F.substr(table, cell, F.lit(8)) for cell in cells))

        return once(F.lit(lexicon), lambda table: F.filter(held, lambda term: is_in(table, term)))

    def part(held: Column) -> Column:
        return F.array(F.struct(F.size(held).alias("size"), F.xxhash64(held).alias("hash")))

    def once(held: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of an array that is computed once, however often ``use`` names it."""
        return F.transform(F.array(held), use)[0]

    def series(held: Column, number: int) -> Column:
        shifts = F.array(*(F.lit((8 * number + 2 * i) % 64) for i in range(DEPTH)))
        none = F.array().cast("array<struct<size:int,hash:bigint>>")

        def add(state: Column, shift: Column) -> Column:
            bits = lambda term: F.call_function("shiftrightunsigned", term, shift).bitwiseAND(F.lit(3))
            quarter = F.filter(state["held"], lambda term: bits(term) == 0)
            thinner = once(quarter, lambda q: F.struct(q.alias("held"), F.concat(state["parts"], part(q)).alias("parts")))
            return F.when(F.size(state["held"]) > 0, thinner).otherwise(state)

        return F.aggregate(shifts, F.struct(held.alias("held"), none.alias("parts")), add, lambda state: state["parts"])

    telling = once(terms(text), lambda held: once(known(held), lambda k: F.when(F.size(k) > 0, k).otherwise(held)))
    return once(telling, lambda k: F.array(part(k), *(series(k, i) for i in range(SERIES))))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each part."""
    return F.array_join(F.transform(F.flatten(prints), lambda p: F.right(F.lpad(F.hex(p["hash"]), 16, "0"), F.lit(6))), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among the parts that hold some but few terms of either text, 0 to 1.

    If there are none, 1 for equal fingerprints and 0 for others.
    """

    def compared(a: Column, b: Column) -> Column:
        return F.struct(F.greatest(a["size"], b["size"]).alias("most"), (a["hash"] == b["hash"]).alias("same"))

    sizes = F.flatten(F.zip_with(one, other, lambda a, b: F.zip_with(a, b, compared)))
    telling = F.filter(sizes, lambda s: s["most"].between(1, TELLING))
    same = F.size(F.filter(telling, lambda s: s["same"]))
    return F.when(F.size(telling) > 0, same / F.size(telling)).otherwise((one == other).cast("double"))


def with_following(documents: DataFrame, id_column: str, columns: list[str], buckets: int) -> DataFrame:
    """Adds ``next_<column>`` of the document with the next lower id; the one after the last is the first.

    Rows are dealt to ``buckets`` ranges of ids. The highest row of each range
    also goes to the range above, whose lowest row it follows, so no range needs
    another. Equal ids are ordered by the first of ``columns``; null ids come last.
    """
    key = F.col(id_column)
    shares = [i / buckets for i in range(1, buckets)]
    found = documents.agg(F.max(key).alias("top"), F.percentile_approx(key, shares or [0.5], 10_000).alias("bounds")).first()
    bounds = sorted(set(found.bounds or []) - {found.top}) if buckets > 1 else []
    limits = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<long>")
    place = F.size(F.filter(limits, lambda bound: bound < key))
    above = F.when(key.eqNullSafe(F.lit(found.top)), 0).when(F.array_contains(limits, key), place + 1)
    copies = F.array_compact(
        F.array(
            F.struct(place.alias("bucket"), F.lit(False).alias("extra")),
            F.when(above.isNotNull(), F.struct(above.alias("bucket"), F.lit(True).alias("extra"))),
        )
    )
    order = Window.partitionBy("place.bucket").orderBy("place.extra", F.desc_nulls_last(id_column), columns[0])
    dealt = documents.select("*", F.explode(copies).alias("place"))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where(~F.col("place.extra")).drop("place")
