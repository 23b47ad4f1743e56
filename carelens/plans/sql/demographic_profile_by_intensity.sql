-- Pathways by intensity class, gender code and ten-year age band.
WITH pi AS ({pathway_intensities}), persons AS ({person_level_predictors})
SELECT p.therapy_intensity, pe.Gender, CAST(FLOOR(pe.Age_ReferralRequest_ReceivedDate / 10) * 10 AS INTEGER) AS age_band,
  COUNT(DISTINCT p.PathwayID) AS pathways
FROM pi p LEFT JOIN persons pe ON p.Person_ID = pe.Person_ID
GROUP BY 1, 2, 3
