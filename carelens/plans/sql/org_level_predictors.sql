-- Provider size and case-mix metrics; per-year rates divide the monthly mean by 12.
WITH cci AS ({care_contact_intensities}),
pi AS ({pathway_intensities}),
spy AS (
  SELECT OrgID_Provider, COUNT(DISTINCT Unique_CareContactID) * 1.0 / NULLIF(COUNT(DISTINCT Unique_MonthID), 0) {per_year} AS sessions_per_year
  FROM care_contacts GROUP BY OrgID_Provider
), asp AS (
  SELECT OrgID_Provider, SUM(sessions) * 1.0 / NULLIF(COUNT(DISTINCT Person_ID), 0) AS average_sessions_per_patient
  FROM (SELECT OrgID_Provider, Person_ID, COUNT(DISTINCT Unique_CareContactID) AS sessions
        FROM care_contacts GROUP BY OrgID_Provider, Person_ID) t
  GROUP BY OrgID_Provider
), psu AS (
  SELECT r.OrgID_Provider,
    COALESCE(COUNT(DISTINCT CASE WHEN therapy_intensity = 'stepped' THEN i.PathwayID END) * 1.0
      / NULLIF(COUNT(DISTINCT CASE WHEN therapy_intensity IN ('stepped','low') THEN i.PathwayID END), 0), 0)
      AS proportion_stepped_up
  FROM pi i LEFT JOIN referral_records r ON i.PathwayID = r.PathwayID
  GROUP BY r.OrgID_Provider
), hl AS (
  SELECT OrgID_Provider,
    COUNT(DISTINCT CASE WHEN intensity = 1 THEN Unique_CareContactID END) * 1.0
      / NULLIF(COUNT(DISTINCT Unique_MonthID), 0) {per_year} AS high_intensity_sessions_per_year,
    COUNT(DISTINCT CASE WHEN intensity = 0 THEN Unique_CareContactID END) * 1.0
      / NULLIF(COUNT(DISTINCT Unique_MonthID), 0) {per_year} AS low_intensity_sessions_per_year
  FROM cci GROUP BY OrgID_Provider
)
SELECT a.OrgID_Provider, CAST(a.average_sessions_per_patient AS DOUBLE) AS average_sessions_per_patient,
  CAST(b.sessions_per_year AS DOUBLE) AS sessions_per_year, CAST(c.proportion_stepped_up AS DOUBLE) AS proportion_stepped_up,
  CAST(d.high_intensity_sessions_per_year AS DOUBLE) AS high_intensity_sessions_per_year,
  CAST(d.low_intensity_sessions_per_year AS DOUBLE) AS low_intensity_sessions_per_year
FROM asp a
LEFT JOIN spy b ON a.OrgID_Provider = b.OrgID_Provider
LEFT JOIN psu c ON a.OrgID_Provider = c.OrgID_Provider
LEFT JOIN hl d ON a.OrgID_Provider = d.OrgID_Provider
