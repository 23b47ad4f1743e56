-- Per provider and reporting month: pathways, patients and contacts with an attended or internet contact.
WITH cci AS ({care_contact_intensities})
SELECT OrgID_Provider, Unique_MonthID, COUNT(DISTINCT PathwayID) AS pathways, COUNT(DISTINCT Person_ID) AS patients,
  COUNT(DISTINCT Unique_CareContactID) AS contacts,
  COUNT(DISTINCT CASE WHEN intensity = 1 THEN Unique_CareContactID END) AS high_contacts,
  COUNT(DISTINCT CASE WHEN intensity = 0 THEN Unique_CareContactID END) AS low_contacts
FROM cci GROUP BY 1, 2
