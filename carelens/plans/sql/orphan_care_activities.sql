-- Procedure rows whose appointment is absent from the appointment table.
SELECT a.Unique_CareContactID, a.PathwayID, a.CodeProcAndProcStatus
FROM care_activities a
WHERE NOT EXISTS (SELECT 1 FROM care_contacts c
                  WHERE c.Unique_CareContactID = a.Unique_CareContactID AND c.PathwayID = a.PathwayID)
