-- Patients referred in more than one pathway.
SELECT Person_ID, COUNT(DISTINCT PathwayID) AS pathways, MIN(ReferralRequestReceivedDate) AS first_referral,
  MAX(ReferralRequestReceivedDate) AS last_referral, COUNT(DISTINCT OrgID_Provider) AS providers
FROM referral_records GROUP BY 1 HAVING COUNT(DISTINCT PathwayID) > 1
