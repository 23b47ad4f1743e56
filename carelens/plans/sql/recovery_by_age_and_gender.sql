-- Recovery rate by gender code and ten-year age band at referral.
WITH f AS ({outcomes_and_predictors_with_flags}),
g AS (
  SELECT Gender, CAST(floor(Age_ReferralRequest_ReceivedDate / 10) * 10 AS INTEGER) AS age_band,
    COUNT(DISTINCT PathwayID) AS pathways,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag THEN PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag AND Recovery_Flag THEN PathwayID END) AS recovered
  FROM f GROUP BY 1, 2
)
SELECT *, CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate FROM g
