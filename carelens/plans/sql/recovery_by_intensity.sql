-- Recovery and reliable-improvement rates per intensity class.
WITH pi AS ({pathway_intensities}), o AS ({pathway_outcomes}),
g AS (
  SELECT therapy_intensity, COUNT(DISTINCT p.PathwayID) AS pathways,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag THEN p.PathwayID END) AS eligible,
    COUNT(DISTINCT CASE WHEN Caseness_Flag AND CompletedTreatment_Flag AND Recovery_Flag THEN p.PathwayID END) AS recovered,
    COUNT(DISTINCT CASE WHEN CompletedTreatment_Flag AND ReliableImprovement_Flag THEN p.PathwayID END) AS improved,
    COUNT(DISTINCT CASE WHEN CompletedTreatment_Flag THEN p.PathwayID END) AS completed
  FROM pi p LEFT JOIN o ON p.PathwayID = o.PathwayID GROUP BY 1
)
SELECT therapy_intensity, pathways, eligible, recovered, improved,
  CAST(recovered AS DOUBLE) / NULLIF(eligible, 0) AS recovery_rate,
  CAST(improved AS DOUBLE) / NULLIF(completed, 0) AS improvement_rate
FROM g
