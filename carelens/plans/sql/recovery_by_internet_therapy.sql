-- Recovery rate per intensity class, split by use of internet-enabled therapy.
WITH f AS ({outcomes_and_predictors_with_flags}),
u AS (SELECT DISTINCT PathwayID FROM internet_therapy_logs WHERE PathwayID IS NOT NULL),
g AS (
  SELECT f.therapy_intensity, u.PathwayID IS NOT NULL AS used_internet_therapy,
    COUNT(DISTINCT f.PathwayID) AS pathways,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag THEN f.PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag AND Recovery_Flag THEN f.PathwayID END) AS recovered
  FROM f LEFT JOIN u ON f.PathwayID = u.PathwayID
  GROUP BY 1, 2
)
SELECT *, CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate FROM g
