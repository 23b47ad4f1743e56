-- Recovery rate by deprivation decile.
WITH f AS ({outcomes_and_predictors_with_flags}),
g AS (
  SELECT IndicesOfDeprivationDecile, COUNT(DISTINCT PathwayID) AS pathways,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag THEN PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag AND Recovery_Flag THEN PathwayID END) AS recovered
  FROM f GROUP BY 1
)
SELECT *, CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate FROM g
