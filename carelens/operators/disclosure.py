"""Withholding counts of a published table so that small ones can't be worked out from its totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import fresh_path
from carelens.sources.sinks import write_and_reload

TOTAL, MISSING = "total", "missing"


def _place(level: Column, column: Column) -> Column:
    """Where in its line a count stands: the total, the missing label or a label."""
    return F.when(level.isin("row", "all"), TOTAL).when(column.isNull(), MISSING).otherwise(F.concat(F.lit("="), column))


def bridges(links: list[tuple]) -> set[int]:
    """Positions of the links that lie on no cycle; two links between the same nodes form one."""
    near: dict = {}
    for i, (one, other) in enumerate(links):
        near.setdefault(one, []).append((other, i))
        near.setdefault(other, []).append((one, i))
    seen, found = {}, set()

    def earliest(node, arrived_by) -> int:
        """The earliest visited node that can be reached from here without the link that led here."""
        reach = seen[node] = len(seen)
        for other, link in near[node]:
            if link == arrived_by:
                continue
            if other in seen:
                reach = min(reach, seen[other])
                continue
            beyond = earliest(other, link)
            if beyond > seen[node]:
                found.add(link)
            reach = min(reach, beyond)
        return reach

    for node in near:
        if node not in seen:
            earliest(node, None)
    return found


def totals_to_withhold(totals: dict[str, int], joined: list[tuple[str, str]], lines: list[list[str]], least: int) -> list[str]:
    """The places whose totals over all rows must be withheld.

    A withheld count links its row with its place. It can be worked out exactly
    if that link lies on no cycle of withheld counts. ``lines`` are the places
    withheld in single rows; ``joined`` are pairs of places that several rows link.
    With all totals withheld every link is on a cycle. Large totals are then
    published, largest first, wherever no small count loses its last cycle.
    """
    group = {place: place for place in totals}
    for one, other in joined:
        old, new = group[one], group[other]
        group = {place: new if g == old else g for place, g in group.items()}
    inner = [(i, group[place]) for i, places in enumerate(lines) for place in places]

    def safe(withheld: list[str]) -> bool:
        small_first = sorted(withheld, key=lambda place: totals[place] >= least)
        small = sum(totals[place] < least for place in withheld)
        open_links = bridges(inner + [("totals", group[place]) for place in small_first])
        return not any(link < len(inner) + small for link in open_links)

    withheld = sorted(totals)
    for place in sorted(totals, key=lambda place: (-totals[place], place)):
        fewer = [p for p in withheld if p != place]
        if totals[place] >= least and safe(fewer):
            withheld = fewer
    return withheld


def withhold_small_counts(cells: DataFrame, row: str, column: str, count: str, least: int = 5) -> DataFrame:
    """A table of counts with all its totals, in which no count under ``least`` is shown or follows from the others.

    ``cells`` has one line per (row, column) that occurs. Rows are non-null and may
    be many; columns are a short list of labels, null included. The result adds
    ``level``: ``cell``, ``row`` or ``column`` for totals, ``all`` for the whole.
    Withheld counts are null, and none of them could be shown without giving a
    small one away. An empty table stays empty.

    A row with one small count also withholds its next smallest, whatever other
    rows do. Only the column totals depend on the whole table, and they depend on
    which places rows withhold together. So the driver sees a few lines per pair
    of labels, however many rows there are.
    """
    spark = cells.sparkSession
    kind = F.element_at(F.array(*map(F.lit, ("cell", "row", "column", "all"))), F.grouping_id().cast("int") + 1)
    table = cells.cube(row, column).agg(kind.alias("level"), F.sum(count).alias(count))
    table = table.withColumn("place", _place(F.col("level"), F.col(column)))

    small = F.col(count) < least
    in_row = Window.partitionBy(row)
    next_smallest = F.row_number().over(in_row.orderBy(small, count, "place")) == 1
    withheld = small | ((F.count_if(small).over(in_row) == 1) & next_smallest)
    rows = write_and_reload(table.where("level in ('cell', 'row')").withColumn("withheld", withheld), fresh_path(spark, "counts"))

    lines = (rows.where("withheld").groupBy(row).agg(F.sort_array(F.collect_set("place")).alias("places"))
             .groupBy("places").agg(F.count(F.lit(1)).alias("rows")))
    pairs = lines.select("places", "rows", F.col("places")[0].alias("one"), F.explode(F.slice("places", 2, F.size("places"))).alias("other"))
    shared = pairs.groupBy("one", "other").agg(F.sum("rows").alias("n"))
    single = pairs.join(shared.where("n = 1"), ["one", "other"]).select("places").distinct()

    totals = table.where("level in ('column', 'all')")
    # at most one total per label, and one line per pair of labels
    hidden = totals_to_withhold({t["place"]: t[count] for t in totals.collect()},
                                [(p.one, p.other) for p in shared.where("n > 1").collect()],
                                [line.places for line in single.collect()], least)
    whole = totals.withColumn("withheld", F.col("place").isin(hidden))
    return rows.unionByName(whole).select("level", row, column, F.when(~F.col("withheld"), F.col(count)).alias(count))
