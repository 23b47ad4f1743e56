-- Per provider and reporting month with appointments, everything counted anew over the rows up to that month.
WITH ends AS (SELECT DISTINCT OrgID_Provider, Unique_MonthID FROM care_contacts)
SELECT e.OrgID_Provider, e.Unique_MonthID,
  COUNT(DISTINCT c.Unique_MonthID) AS months, COUNT(DISTINCT c.Unique_CareContactID) AS appointments,
  COUNT(DISTINCT c.Person_ID) AS patients,
  COUNT(DISTINCT COALESCE(c.Person_ID, '') || ' ' || c.Unique_CareContactID) AS sessions,
  COUNT(DISTINCT COALESCE(c.Person_ID, '') || ' ' || c.Unique_CareContactID) / NULLIF(COUNT(DISTINCT c.Person_ID), 0)
    AS average_sessions_per_patient
FROM ends e JOIN care_contacts c
  ON c.OrgID_Provider IS NOT DISTINCT FROM e.OrgID_Provider AND c.Unique_MonthID <= e.Unique_MonthID
GROUP BY 1, 2
