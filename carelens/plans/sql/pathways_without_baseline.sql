-- Pathways whose first-contact month has no usable referral record.
WITH pi AS ({pathway_intensities}), init AS ({initial_scores})
SELECT p.Person_ID, p.PathwayID, p.first_contact, COUNT(i.PathwayID) AS usable_records,
  MAX(CASE WHEN i.RecordStartDate <= p.first_contact THEN i.RecordStartDate END) AS latest_before,
  MIN(CASE WHEN i.RecordStartDate > p.first_contact THEN i.RecordStartDate END) AS earliest_after
FROM pi p LEFT JOIN init i ON i.PathwayID = p.PathwayID
GROUP BY p.Person_ID, p.PathwayID, p.first_contact
HAVING NOT COALESCE(BOOL_OR(i.RecordStartDate = CAST(date_trunc('month', p.first_contact) AS DATE)), FALSE)
