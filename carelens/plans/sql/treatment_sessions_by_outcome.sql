-- Per intensity class and recovery flag, treatment contacts of completed pathways at caseness.
WITH pi AS ({pathway_intensities}), o AS ({pathway_outcomes}),
rows AS (
  SELECT pi.therapy_intensity, o.Recovery_Flag AS recovered, pi.contacts
  FROM pi JOIN o ON pi.PathwayID = o.PathwayID
  WHERE o.Caseness_Flag AND o.CompletedTreatment_Flag
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY therapy_intensity, recovered ORDER BY contacts) AS pos,
    COUNT(*) OVER (PARTITION BY therapy_intensity, recovered) AS n
  FROM rows
)
SELECT therapy_intensity, recovered, COUNT(*) AS pathways, AVG(contacts) AS mean_contacts,
  MIN(CASE WHEN pos >= 0.5 * n THEN contacts END) AS median_contacts,
  MIN(CASE WHEN pos >= 0.9 * n THEN contacts END) AS p90_contacts
FROM ranked GROUP BY 1, 2
