-- Per pathway, the days from first to last contact.
WITH pi AS ({pathway_intensities}), cci AS ({care_contact_intensities}),
last AS (SELECT Person_ID, PathwayID, MAX(CareContDate) AS last_contact FROM cci GROUP BY 1, 2)
SELECT p.Person_ID, p.PathwayID, p.therapy_intensity, p.contacts, p.first_contact, l.last_contact,
  CAST(l.last_contact - p.first_contact AS INTEGER) AS duration_days
FROM pi p LEFT JOIN last l ON p.Person_ID IS NOT DISTINCT FROM l.Person_ID AND p.PathwayID = l.PathwayID
