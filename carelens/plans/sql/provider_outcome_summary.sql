-- Per baseline provider: pathways, recovery and improvement rates, and size metrics.
WITH f AS ({outcomes_and_predictors_with_flags}), org AS ({org_level_predictors}),
g AS (
  SELECT OrgID_Provider, COUNT(DISTINCT PathwayID) AS pathways,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag THEN PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag AND Recovery_Flag THEN PathwayID END) AS recovered,
    COUNT(DISTINCT CASE WHEN CompletedTreatment_Flag AND ReliableImprovement_Flag THEN PathwayID END) AS improved,
    COUNT(DISTINCT CASE WHEN CompletedTreatment_Flag THEN PathwayID END) AS completed
  FROM f WHERE OrgID_Provider IS NOT NULL GROUP BY 1
)
SELECT g.OrgID_Provider, pathways, eligible, recovered, CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate,
  CAST(improved AS DOUBLE) / NULLIF(completed, 0) AS improvement_rate, o.sessions_per_year, o.proportion_stepped_up
FROM g LEFT JOIN org o ON g.OrgID_Provider = o.OrgID_Provider
