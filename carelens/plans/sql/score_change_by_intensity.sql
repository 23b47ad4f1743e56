-- Mean change from baseline to last score per intensity class.
WITH f AS ({outcomes_and_predictors})
SELECT therapy_intensity,
  COUNT(PHQ9_FirstScore - PHQ9_LastScore) AS phq9_pairs, AVG(PHQ9_FirstScore - PHQ9_LastScore) AS mean_phq9_change,
  COUNT(GAD_FirstScore - GAD_LastScore) AS gad_pairs, AVG(GAD_FirstScore - GAD_LastScore) AS mean_gad_change,
  COUNT(WSAS_FirstScore - WSAS_LastScore) AS wsas_pairs, AVG(WSAS_FirstScore - WSAS_LastScore) AS mean_wsas_change
FROM f GROUP BY 1
