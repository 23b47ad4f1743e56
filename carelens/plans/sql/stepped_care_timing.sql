-- Per provider, stepped-up pathways and the days from first low to first high intensity contact.
WITH f AS ({outcomes_and_predictors}),
s AS (
  SELECT DISTINCT OrgID_Provider, PathwayID, low_intensity_first_date, high_intensity_first_date
  FROM f WHERE therapy_intensity = 'stepped'
)
SELECT OrgID_Provider, COUNT(DISTINCT PathwayID) AS stepped_pathways,
  AVG(high_intensity_first_date - low_intensity_first_date) AS mean_step_days,
  CAST(MAX(high_intensity_first_date - low_intensity_first_date) AS INTEGER) AS max_step_days
FROM s GROUP BY 1
