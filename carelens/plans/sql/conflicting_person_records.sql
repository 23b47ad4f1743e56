-- Patients whose records disagree on gender, gender identity or deprivation decile.
SELECT Person_ID, COUNT(*) AS records, COUNT(DISTINCT Gender) AS gender_values,
  COUNT(DISTINCT GenderIdentity) AS identity_values, COUNT(DISTINCT IndicesOfDeprivationDecile) AS decile_values,
  MIN(Age_RP_StartDate) AS age_min, MAX(Age_RP_StartDate) AS age_max
FROM (SELECT DISTINCT * FROM person_records) t
GROUP BY Person_ID
HAVING COUNT(DISTINCT Gender) > 1 OR COUNT(DISTINCT GenderIdentity) > 1 OR COUNT(DISTINCT IndicesOfDeprivationDecile) > 1
