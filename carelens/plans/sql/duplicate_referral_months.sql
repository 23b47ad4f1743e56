-- Pathway-months reported more than once, with distinct and usable row counts.
WITH g AS (
  SELECT PathwayID, Unique_MonthID, COUNT(*) AS rows,
    SUM(CASE WHEN UsePathway_Flag THEN 1 ELSE 0 END) AS usable_rows
  FROM referral_records GROUP BY 1, 2 HAVING COUNT(*) >= 2
), d AS (
  SELECT PathwayID, Unique_MonthID, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM referral_records) t GROUP BY 1, 2
)
SELECT g.PathwayID, g.Unique_MonthID, g.rows, d.distinct_rows, CAST(g.usable_rows AS BIGINT) AS usable_rows
FROM g JOIN d ON g.PathwayID IS NOT DISTINCT FROM d.PathwayID AND g.Unique_MonthID IS NOT DISTINCT FROM d.Unique_MonthID
