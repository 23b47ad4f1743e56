-- Rows, distinct rows, null-key rows and repeated-key rows of each extract.
SELECT 'care_contacts' AS table_name, (SELECT COUNT(*) FROM care_contacts) AS rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM care_contacts)) AS distinct_rows,
  (SELECT COUNT(*) FROM care_contacts WHERE Unique_CareContactID IS NULL OR PathwayID IS NULL OR Unique_MonthID IS NULL OR CareContDate IS NULL) AS null_key_rows,
  (SELECT COUNT(*) FROM care_contacts WHERE NOT (Unique_CareContactID IS NULL OR PathwayID IS NULL OR Unique_MonthID IS NULL OR CareContDate IS NULL))
  - (SELECT COUNT(*) FROM (SELECT DISTINCT Unique_CareContactID, PathwayID, Unique_MonthID, CareContDate FROM care_contacts
     WHERE NOT (Unique_CareContactID IS NULL OR PathwayID IS NULL OR Unique_MonthID IS NULL OR CareContDate IS NULL))) AS repeated_key_rows
UNION ALL
SELECT 'care_activities', (SELECT COUNT(*) FROM care_activities),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM care_activities)),
  (SELECT COUNT(*) FROM care_activities WHERE Unique_CareContactID IS NULL OR PathwayID IS NULL OR CodeProcAndProcStatus IS NULL),
  (SELECT COUNT(*) FROM care_activities WHERE NOT (Unique_CareContactID IS NULL OR PathwayID IS NULL OR CodeProcAndProcStatus IS NULL))
  - (SELECT COUNT(*) FROM (SELECT DISTINCT Unique_CareContactID, PathwayID, CodeProcAndProcStatus FROM care_activities
     WHERE NOT (Unique_CareContactID IS NULL OR PathwayID IS NULL OR CodeProcAndProcStatus IS NULL)))
UNION ALL
SELECT 'referral_records', (SELECT COUNT(*) FROM referral_records),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM referral_records)),
  (SELECT COUNT(*) FROM referral_records WHERE PathwayID IS NULL OR Unique_MonthID IS NULL OR UsePathway_Flag IS NULL),
  (SELECT COUNT(*) FROM referral_records WHERE NOT (PathwayID IS NULL OR Unique_MonthID IS NULL OR UsePathway_Flag IS NULL))
  - (SELECT COUNT(*) FROM (SELECT DISTINCT PathwayID, Unique_MonthID, UsePathway_Flag FROM referral_records
     WHERE NOT (PathwayID IS NULL OR Unique_MonthID IS NULL OR UsePathway_Flag IS NULL)))
UNION ALL
SELECT 'internet_therapy_logs', (SELECT COUNT(*) FROM internet_therapy_logs),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM internet_therapy_logs)),
  (SELECT COUNT(*) FROM internet_therapy_logs WHERE PathwayID IS NULL OR StartDateIntEnabledTherLog IS NULL),
  (SELECT COUNT(*) FROM internet_therapy_logs WHERE NOT (PathwayID IS NULL OR StartDateIntEnabledTherLog IS NULL))
  - (SELECT COUNT(*) FROM (SELECT DISTINCT PathwayID, StartDateIntEnabledTherLog FROM internet_therapy_logs
     WHERE NOT (PathwayID IS NULL OR StartDateIntEnabledTherLog IS NULL)))
UNION ALL
SELECT 'person_records', (SELECT COUNT(*) FROM person_records),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person_records)),
  (SELECT COUNT(*) FROM person_records WHERE Person_ID IS NULL),
  (SELECT COUNT(*) FROM person_records WHERE Person_ID IS NOT NULL)
  - (SELECT COUNT(DISTINCT Person_ID) FROM person_records)
UNION ALL
SELECT 'staff_snapshots', (SELECT COUNT(*) FROM staff_snapshots),
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff_snapshots)),
  (SELECT COUNT(*) FROM staff_snapshots WHERE Fact_Unique_NHS_Identifier IS NULL OR Time_Tm_End_Date IS NULL OR Fact_Contracted_WTE IS NULL),
  (SELECT COUNT(*) FROM staff_snapshots WHERE NOT (Fact_Unique_NHS_Identifier IS NULL OR Time_Tm_End_Date IS NULL OR Fact_Contracted_WTE IS NULL))
  - (SELECT COUNT(*) FROM (SELECT DISTINCT Fact_Unique_NHS_Identifier, Time_Tm_End_Date, Fact_Contracted_WTE FROM staff_snapshots
     WHERE NOT (Fact_Unique_NHS_Identifier IS NULL OR Time_Tm_End_Date IS NULL OR Fact_Contracted_WTE IS NULL)))
