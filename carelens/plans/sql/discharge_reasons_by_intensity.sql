-- Current discharges by intensity class and reason, with each reason's share of its class.
WITH ended AS (
  SELECT PathwayID, EndOfCareReason FROM discharge_records
  QUALIFY row_number() OVER (PARTITION BY PathwayID ORDER BY Unique_MonthID DESC,
    DischargeDate DESC NULLS LAST, EndOfCareReason DESC NULLS LAST) = 1
), classes AS (SELECT DISTINCT PathwayID, therapy_intensity FROM ({pathway_intensities})),
counted AS (
  SELECT therapy_intensity, EndOfCareReason, count(*) AS pathways
  FROM ended LEFT JOIN classes USING (PathwayID) GROUP BY ALL
)
SELECT *, pathways / sum(pathways) OVER (PARTITION BY therapy_intensity) AS share FROM counted
