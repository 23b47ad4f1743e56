-- Attended appointments with the highest procedure intensity, plus internet-therapy days.
WITH coded AS (
  SELECT Unique_CareContactID, PathwayID,
         MAX(CASE WHEN CodeProcAndProcStatus IN ('1127281000000100','1129471000000105','842901000000108',
                   '286711000000107','314034001','449030000','933221000000107','1026131000000100',
                   '304891004','228557008','443730003') THEN 1
                  WHEN CodeProcAndProcStatus IN ('748051000000105','748101000000105','748041000000107',
                   '748091000000102','748061000000108','702545008','1026111000000108','975131000000104') THEN 0
                  ELSE -1 END) AS act
  FROM care_activities GROUP BY Unique_CareContactID, PathwayID
)
SELECT c.Unique_MonthID, c.Person_ID, c.PathwayID, c.Unique_CareContactID, c.AppType, c.CareContDate,
       c.OrgID_Provider, CAST(MAX(COALESCE(a.act, -1)) AS INTEGER) AS intensity
FROM care_contacts c
LEFT JOIN coded a ON c.Unique_CareContactID = a.Unique_CareContactID AND c.PathwayID = a.PathwayID
WHERE c.AppType IN ('01','02','03','05') AND c.AttendOrDNACode IN ('5','6')
GROUP BY c.Unique_MonthID, c.Person_ID, c.PathwayID, c.Unique_CareContactID, c.AppType, c.CareContDate,
         c.OrgID_Provider
UNION ALL
SELECT DISTINCT Unique_MonthID, Person_ID, PathwayID, strftime(StartDateIntEnabledTherLog, '%Y-%m-%d'),
       'Internet Enabled Therapy', StartDateIntEnabledTherLog, OrgID_Provider, 0
FROM internet_therapy_logs
