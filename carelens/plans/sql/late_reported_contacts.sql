-- Appointment rows reported in another month than they took place in, per provider.
SELECT OrgID_Provider, CAST(Unique_MonthID - (12 * (year(CareContDate) - 1900) + month(CareContDate) - 3) AS INTEGER) AS months_late,
  COUNT(*) AS rows, COUNT(DISTINCT Unique_CareContactID) AS contacts
FROM care_contacts
WHERE Unique_MonthID - (12 * (year(CareContDate) - 1900) + month(CareContDate) - 3) <> 0
GROUP BY 1, 2
