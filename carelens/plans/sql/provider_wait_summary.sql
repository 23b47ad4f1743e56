-- Per provider, exact median, 90th percentile and mean wait from referral to first contact.
WITH f AS ({outcomes_and_predictors}), w AS ({referral_to_treatment_wait}),
waits AS (SELECT PathwayID, MIN(days_to_first_contact) AS wait FROM w GROUP BY 1),
pairs AS (
  SELECT DISTINCT f.OrgID_Provider, f.PathwayID, waits.wait FROM f JOIN waits ON f.PathwayID = waits.PathwayID
  WHERE f.OrgID_Provider IS NOT NULL AND waits.wait IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY OrgID_Provider ORDER BY wait) AS pos,
    COUNT(*) OVER (PARTITION BY OrgID_Provider) AS n
  FROM pairs
)
SELECT OrgID_Provider, COUNT(*) AS pathways,
  CAST(MIN(CASE WHEN pos >= 0.5 * n THEN wait END) AS INTEGER) AS median_wait,
  CAST(MIN(CASE WHEN pos >= 0.9 * n THEN wait END) AS INTEGER) AS p90_wait,
  AVG(wait) AS mean_wait
FROM ranked GROUP BY 1
