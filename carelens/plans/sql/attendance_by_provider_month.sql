-- Per provider and calendar month: booked, attended and missed appointments, and the attendance rate.
WITH g AS (
  SELECT OrgID_Provider, CAST(date_trunc('month', CareContDate) AS DATE) AS month,
    COUNT(DISTINCT Unique_CareContactID) AS appointments,
    COUNT(DISTINCT CASE WHEN AttendOrDNACode IN ('5','6') THEN Unique_CareContactID END) AS attended,
    COUNT(DISTINCT CASE WHEN AttendOrDNACode = '3' THEN Unique_CareContactID END) AS did_not_attend
  FROM care_contacts GROUP BY 1, 2
)
SELECT *, CAST(attended AS DOUBLE) / NULLIF(appointments, 0) AS attendance_rate FROM g
