-- Per therapy intensity class, appointments booked, attended and missed, counted per pathway and summed.
WITH per_pathway AS (
  SELECT Person_ID, PathwayID,
    COUNT(DISTINCT Unique_CareContactID) AS appointments,
    COUNT(DISTINCT CASE WHEN AttendOrDNACode IN ('5','6') THEN Unique_CareContactID END) AS attended,
    COUNT(DISTINCT CASE WHEN AttendOrDNACode = '3' THEN Unique_CareContactID END) AS did_not_attend
  FROM care_contacts GROUP BY Person_ID, PathwayID
), pi AS (
  {pathway_intensities}
)
SELECT pi.therapy_intensity, COUNT(*) AS pathways, SUM(p.appointments) AS appointments,
  SUM(p.attended) AS attended, SUM(p.did_not_attend) AS did_not_attend,
  CAST(SUM(p.did_not_attend) AS DOUBLE) / NULLIF(SUM(p.appointments), 0) AS did_not_attend_rate
FROM per_pathway p
LEFT JOIN pi ON p.Person_ID IS NOT DISTINCT FROM pi.Person_ID AND p.PathwayID = pi.PathwayID
GROUP BY pi.therapy_intensity
