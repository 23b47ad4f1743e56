-- Rows and distinct pathways or persons per extract and reporting month.
SELECT 'care_contacts' AS table_name, Unique_MonthID, CAST(DATE '1900-04-01' + TO_MONTHS(Unique_MonthID - 1) AS DATE) AS month_start,
  COUNT(*) AS rows, COUNT(DISTINCT PathwayID) AS entities FROM care_contacts GROUP BY 2
UNION ALL
SELECT 'referral_records', Unique_MonthID, CAST(DATE '1900-04-01' + TO_MONTHS(Unique_MonthID - 1) AS DATE),
  COUNT(*), COUNT(DISTINCT PathwayID) FROM referral_records GROUP BY 2
UNION ALL
SELECT 'internet_therapy_logs', Unique_MonthID, CAST(DATE '1900-04-01' + TO_MONTHS(Unique_MonthID - 1) AS DATE),
  COUNT(*), COUNT(DISTINCT PathwayID) FROM internet_therapy_logs GROUP BY 2
UNION ALL
SELECT 'person_records', Unique_MonthID, CAST(DATE '1900-04-01' + TO_MONTHS(Unique_MonthID - 1) AS DATE),
  COUNT(*), COUNT(DISTINCT Person_ID) FROM person_records GROUP BY 2
