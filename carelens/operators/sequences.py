"""Frequent event sequences: the routes that many pathways take."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = " > "


def event_lists(timeline: DataFrame) -> DataFrame:
    """(PathwayID, events): each pathway's event names in order."""
    in_order = F.array_sort(F.collect_list(F.struct("event_number", "event")))
    return timeline.groupBy("PathwayID").agg(in_order.getField("event").alias("events"))


def frequent_sequences(lists: DataFrame, least_share: float) -> DataFrame:
    """(events, pathways) for every sequence that at least ``least_share`` of the rows' ``events`` contain in order."""
    each_alone = lists.select(F.transform("events", lambda e: F.array(e)).alias("sequence"))
    total = lists.count()
    # just under the share: the exact comparison follows, free of the search's own rounding
    search = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(each_alone).where(F.col("freq") / F.lit(total) >= least_share)
    return found.select(F.flatten("sequence").alias("events"), F.col("freq").alias("pathways"))


def followed(events: list[str], known: set[tuple[str, ...]]) -> Iterator[tuple[str, ...]]:
    """The sequences of ``known`` that ``events`` contain in order; every beginning of a known sequence is known too."""
    names = set(events)
    open_ones: list[tuple[tuple[str, ...], int]] = [((), 0)]
    while open_ones:
        before, start = open_ones.pop()
        for name in names:
            if (longer := (*before, name)) in known and name in events[start:]:
                yield longer
                open_ones.append((longer, events.index(name, start) + 1))


def count_followers(lists: DataFrame, sequences: DataFrame) -> DataFrame:
    """(events, followers): how many of the rows' event lists contain each frequent sequence.

    The sequences reach every task. How many there are depends on the share asked
    for and not on the number of pathways. Equal lists are followed once.
    """
    known = {tuple(row.events) for row in sequences.select("events").collect()}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, ...]] = Counter()
        for batch in batches:
            for events, n in zip(batch["events"], batch["n"]):
                counts.update(dict.fromkeys(followed(list(events), known), n))
        yield pd.DataFrame({"events": list(map(list, counts)), "n": list(counts.values())})

    alike = lists.groupBy("events").agg(F.count(F.lit(1)).alias("n"))
    partial = alike.mapInPandas(counted, "events array<string>, n long")
    return partial.groupBy("events").agg(F.sum("n").alias("followers"))
