"""Workforce flow measures.

Each measure is the row's contracted WTE when its condition holds, and zero
when the condition is false or unknown (a null flag makes it unknown).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.sources.schemas import WTE_TYPE

UNDER_55, OVER_55, UNKNOWN_AGE = "Under 55", "55+", ""

def age_band(age: Column) -> Column:
    """``Under 55`` up to 54, ``55+`` above, the empty string for an unknown age."""
    return F.when(age <= 54, F.lit(UNDER_55)).when(age > 54, F.lit(OVER_55)).otherwise(F.lit(UNKNOWN_AGE))


def wte_if(condition: Column) -> Column:
    """Contracted WTE when the condition is true, zero when it is false or null."""
    wte = F.col("Fact_Contracted_WTE")
    return F.when(condition, wte).otherwise(F.lit(0).cast(WTE_TYPE)).cast(WTE_TYPE)


def flow_measures(band: Column) -> dict[str, Column]:
    """The eleven flow measures, by output name, in report order."""
    prof = F.col("profession")
    prof_from = F.col("profession_From_Yearly_Working")
    prof_to = F.col("profession_To_Yearly_Working")
    occ_from = F.col("Occ_Occupation_Code_From_Yearly_Working")
    occ_to = F.col("Occ_Occupation_Code_To_Yearly_Working")
    nq, ir = F.col("newly_qualified_check"), F.col("international_recruit_check")
    leaving = occ_to.isNull()
    return {
        # new to the workforce: no occupation a year earlier
        "joiner": wte_if(occ_from.isNull()),
        # newly qualified, whatever the history
        "joiner_NQ": wte_if(nq),
        # international recruit; newly qualified takes priority
        "joiner_IR": wte_if(~nq & ir),
        # wider labour market: a joiner that is neither of the above
        "joiner_WLM": wte_if(~nq & ~ir & occ_from.isNull()),
        # same profession as a year earlier / a year later
        "remainer": wte_if(prof_from == prof),
        "stayer": wte_if(prof_to == prof),
        # came from another profession within the workforce
        "churn_joiner": wte_if((prof_from != prof) & prof_from.isNotNull() & ~nq & ~ir),
        # moves to another profession within the workforce
        "churn_leaver": wte_if((prof_to != prof) & prof_to.isNotNull()),
        # leaves the workforce: no occupation a year later
        "leaver": wte_if(leaving),
        "leaver55andOver": wte_if(leaving & (band == F.lit(OVER_55))),
        "leaverUnder55": wte_if(leaving & (band == F.lit(UNDER_55))),
    }
