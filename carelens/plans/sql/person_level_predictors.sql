-- One demographic row per patient, each column reduced on its own.
SELECT Person_ID, MIN(Age_RP_StartDate) AS Age_ReferralRequest_ReceivedDate, MAX(Gender) AS Gender,
  MAX(GenderIdentity) AS GenderIdentity, MAX(GenderIdentitySameAtBirth) AS GenderIdentitySameAtBirth,
  MAX(IndicesOfDeprivationDecile) AS IndicesOfDeprivationDecile,
  MAX(IndicesOfDeprivationQuartile) AS IndicesOfDeprivationQuartile
FROM person_records GROUP BY Person_ID
