-- Pathways with appointments but no referral record.
SELECT PathwayID, COUNT(DISTINCT Unique_CareContactID) AS contacts, MIN(CareContDate) AS first_date,
  MAX(CareContDate) AS last_date
FROM care_contacts c
WHERE NOT EXISTS (SELECT 1 FROM referral_records r WHERE r.PathwayID = c.PathwayID)
GROUP BY 1
