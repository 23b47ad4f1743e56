"""Where the workforce is heading: projected WTE, and what each yearly change is made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.workforce import DATE, PERSON, WTE, financial_year_ends

EARLIER = "profession_From_Yearly_Working"
BRIDGE_PARTS = ["opening", "joined", "moved_in", "departed", "moved_out", "hours_change", "closing"]


def _plain(profession: str) -> Column:
    """A profession without differences of case or outer spaces."""
    return F.lower(F.trim(profession))


def profession_flows(flows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """How the year up to the latest financial year end moved WTE between professions.

    Returns (profession, year_end, wte) at that year end; (earlier, profession,
    rate), the share of an earlier profession's WTE that becomes another's; and
    (profession, intake), the WTE that comes from outside or from professions
    without WTE a year earlier. Those professions keep what they have.
    """
    rows = (financial_year_ends(flows).where(F.col("profession").isNotNull())
            .select(DATE, _plain("profession").alias("profession"), _plain(EARLIER).alias("earlier"),
                    F.coalesce(F.col(WTE), F.lit(0)).cast("double").alias("wte")))
    last = rows.agg(F.max(DATE)).first()[0]
    latest = rows.where(F.col(DATE) == F.lit(last).cast("date"))
    before = (rows.where(F.col(DATE) == F.add_months(F.lit(last).cast("date"), -12))
              .groupBy(F.col("profession").alias("earlier")).agg(F.sum("wte").alias("had")).where("had > 0"))
    now = latest.groupBy("profession", F.col(DATE).alias("year_end")).agg(F.sum("wte").alias("wte"))
    moved = latest.groupBy("earlier", "profession").agg(F.sum("wte").alias("moved")).join(before, "earlier", "left")
    known = F.col("had").isNotNull()
    rates = moved.where(known).select("earlier", "profession", (F.col("moved") / F.col("had")).alias("rate"))
    new = now.select(F.col("profession").alias("earlier")).join(before, "earlier", "left_anti")
    rates = rates.union(new.select("earlier", F.col("earlier").alias("profession"), F.lit(1.0)))
    intake = moved.where(~known).groupBy("profession").agg(F.sum("moved").alias("intake"))
    return now, rates, intake


def project_year(wte: DataFrame, rates: DataFrame, intake: DataFrame) -> DataFrame:
    """(profession, year_end, wte) a year later, for the same professions, if the flows repeat."""
    arriving = (wte.withColumnRenamed("profession", "earlier").join(rates, "earlier")
                .groupBy("profession").agg(F.sum(F.col("wte") * F.col("rate")).alias("arriving")))
    total = F.coalesce("arriving", F.lit(0.0)) + F.coalesce("intake", F.lit(0.0))
    return (wte.select("profession", F.add_months("year_end", 12).alias("year_end"))
            .join(arriving, "profession", "left").join(intake, "profession", "left")
            .select("profession", "year_end", total.alias("wte")))


def workforce_change_bridge(snapshots: DataFrame) -> DataFrame:
    """Each organisation's yearly change in WTE per profession, split into parts that add up to it.

    Staff rows of both dates meet in one grouping by person, unit and year, so no
    join has to match null organisations or professions.
    """
    unit = ["Org_Ocs_Code", "profession"]
    march = financial_year_ends(snapshots).distinct().select(
        PERSON, DATE, "Org_Ocs_Code", _plain("profession").alias("profession"),
        F.coalesce(F.col(WTE), F.lit(0)).alias("wte"))
    dates = march.select(F.col(DATE).alias("year_end")).distinct()
    years = dates.join(dates.select(F.add_months("year_end", 12).alias("year_end")), "year_end")

    def side(year_end: Column, now: bool) -> DataFrame:
        return march.select(PERSON, *unit, year_end.alias("year_end"), F.lit(now).alias("now"), "wte")

    both = side(F.col(DATE), True).union(side(F.add_months(DATE, 12), False)).join(years, "year_end")
    now = F.col("now")
    wte_of = lambda when: F.coalesce(F.sum(F.when(when, F.col("wte"))), F.lit(0))
    person = both.groupBy("year_end", PERSON, *unit).agg(
        wte_of(~now).alias("opening"), wte_of(now).alias("closing"),
        F.max(~now).alias("was_here"), F.max(now).alias("is_here"))
    anywhere = Window.partitionBy("year_end", PERSON)
    person = person.select("*", F.max("was_here").over(anywhere).alias("was_staff"), F.max("is_here").over(anywhere).alias("is_staff"))
    was, is_, opening, closing = (F.col(c) for c in ("was_here", "is_here", "opening", "closing"))
    parts = {"opening": opening, "joined": F.when(~was & ~F.col("was_staff"), closing),
             "moved_in": F.when(~was & F.col("was_staff"), closing), "departed": F.when(~is_ & ~F.col("is_staff"), opening),
             "moved_out": F.when(~is_ & F.col("is_staff"), opening), "hours_change": F.when(was & is_, closing - opening),
             "closing": closing}
    return person.groupBy("year_end", *unit).agg(
        *[F.coalesce(F.sum(parts[name]), F.lit(0)).cast("decimal(19,5)").alias(name) for name in BRIDGE_PARTS])

