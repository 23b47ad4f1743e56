-- Recoveries per provider against those expected from each stratum's overall rate.
WITH cases AS (
  SELECT DISTINCT OrgID_Provider, PathwayID, PHQ9_FirstScore // 5 AS severity, PresentingComplaint,
    IndicesOfDeprivationQuartile, coalesce(Recovery_Flag, false)::INT AS well
  FROM ({outcomes_and_predictors_with_flags})
  WHERE Caseness_Flag AND CompletedTreatment_Flag AND OrgID_Provider IS NOT NULL
), rated AS (
  SELECT *, avg(well) OVER (PARTITION BY severity, PresentingComplaint, IndicesOfDeprivationQuartile) AS p FROM cases
)
SELECT OrgID_Provider, count(*) AS cases, sum(well) AS recovered, sum(p) AS expected,
  sqrt(sum(p * (1 - p))) AS expected_sd, sum(well) / nullif(sum(p), 0) AS ratio
FROM rated GROUP BY ALL
