-- Per pathway, days from the earliest referral date to first contact and to first treatment.
WITH pi AS ({pathway_intensities}),
r AS (SELECT PathwayID, MIN(ReferralRequestReceivedDate) AS referral_date FROM referral_records GROUP BY 1)
SELECT p.Person_ID, p.PathwayID, r.referral_date, CAST(p.first_contact - r.referral_date AS INTEGER) AS days_to_first_contact,
  CAST(LEAST(p.low_intensity_first_date, p.high_intensity_first_date) - r.referral_date AS INTEGER) AS days_to_treatment
FROM pi p LEFT JOIN r ON p.PathwayID = r.PathwayID
