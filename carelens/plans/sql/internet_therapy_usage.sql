-- Per programme and reporting month: entries, pathways, minutes and session days over distinct rows.
SELECT IntEnabledTherProg, Unique_MonthID, COUNT(*) AS entries, COUNT(DISTINCT PathwayID) AS pathways,
  CAST(SUM(DurationIntEnabledTher) AS BIGINT) AS minutes,
  COUNT(DISTINCT CASE WHEN StartDateIntEnabledTherLog IS NOT NULL AND PathwayID IS NOT NULL
                      THEN PathwayID || '|' || CAST(StartDateIntEnabledTherLog AS VARCHAR) END) AS session_days
FROM (SELECT DISTINCT * FROM internet_therapy_logs) t GROUP BY 1, 2
