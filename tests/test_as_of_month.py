"""The month-by-month classes equal a reclassification over the rows up to each month."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.operators.pathways import AS_OF_COLUMNS, pathway_intensities
from carelens.plans.therapy import TherapyModel, pathway_intensity_as_of_month


def test_as_of_month_equals_brute_force(spark, odd):
    result = pathway_intensity_as_of_month(spark, odd).persist()
    cci = TherapyModel(spark, odd).care_contact_intensities().persist()
    bounds = cci.agg(F.min("Unique_MonthID"), F.max("Unique_MonthID")).first()
    lo, hi = bounds[0], bounds[1]
    for month in sorted({lo, lo + 7, (lo + hi) // 2, hi - 1, hi}):
        expected = (pathway_intensities(cci.where(F.col("Unique_MonthID") <= month))
                    .select(F.lit(month).alias("as_of_month"), *AS_OF_COLUMNS[1:]))
        got = result.where(F.col("as_of_month") == month)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
    assert result.agg(F.min("as_of_month"), F.max("as_of_month")).first() == (lo, hi)
