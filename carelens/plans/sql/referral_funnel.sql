-- Pathways per provider and referral month, and how many of them reach each stage.
WITH stage AS (
  SELECT PathwayID, date_trunc('month', min(ReferralRequestReceivedDate))::DATE AS referral_month,
    bool_or(CompletedTreatment_Flag) AS done, bool_or(Caseness_Flag) AND bool_or(Recovery_Flag) AS well
  FROM referral_records GROUP BY ALL
), session AS (
  SELECT PathwayID, count(DISTINCT Unique_CareContactID) FILTER (AppType <> '01') AS n
  FROM ({care_contact_intensities}) GROUP BY ALL
)
SELECT OrgID_Provider, referral_month, count(*) AS referred, count(n) AS seen, count(*) FILTER (n > 0) AS treated,
  count(*) FILTER (n > 1) AS course, count(*) FILTER (n > 1 AND done) AS completed,
  count(*) FILTER (n > 1 AND done AND well) AS recovered
FROM (SELECT DISTINCT PathwayID, OrgID_Provider FROM referral_records)
JOIN stage USING (PathwayID) LEFT JOIN session USING (PathwayID) GROUP BY ALL
