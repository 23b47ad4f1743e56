-- Per baseline provider and month of last contact, completed pathways and their recovery rates.
WITH f AS ({outcomes_and_predictors_with_flags}), d AS ({pathway_treatment_duration}),
g AS (
  SELECT f.OrgID_Provider, date_trunc('month', d.last_contact) AS end_month,
    COUNT(DISTINCT f.PathwayID) AS completed,
    COUNT(DISTINCT CASE WHEN f.Caseness_Flag THEN f.PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN f.Caseness_Flag AND f.Recovery_Flag THEN f.PathwayID END) AS recovered,
    COUNT(DISTINCT CASE WHEN f.ReliableImprovement_Flag THEN f.PathwayID END) AS improved
  FROM f LEFT JOIN d ON f.Person_ID IS NOT DISTINCT FROM d.Person_ID AND f.PathwayID = d.PathwayID
  WHERE f.OrgID_Provider IS NOT NULL AND f.CompletedTreatment_Flag
  GROUP BY 1, 2
)
SELECT OrgID_Provider, CAST(end_month AS DATE) AS end_month, completed, eligible, recovered, improved,
  CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate,
  CAST(improved AS DOUBLE) / NULLIF(completed, 0) AS improvement_rate
FROM g
