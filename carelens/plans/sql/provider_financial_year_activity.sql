-- Per provider and April-to-March year: appointments, attended, patients and pathways.
SELECT OrgID_Provider, CAST(year(CareContDate) - CASE WHEN month(CareContDate) < 4 THEN 1 ELSE 0 END AS INTEGER) AS financial_year,
  COUNT(DISTINCT Unique_CareContactID) AS appointments,
  COUNT(DISTINCT CASE WHEN AttendOrDNACode IN ('5','6') THEN Unique_CareContactID END) AS attended,
  COUNT(DISTINCT Person_ID) AS patients, COUNT(DISTINCT PathwayID) AS pathways
FROM care_contacts GROUP BY 1, 2
