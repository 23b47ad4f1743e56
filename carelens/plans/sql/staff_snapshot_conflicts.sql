-- Staff members with several snapshot rows on one date, and how many of them differ.
WITH g AS (
  SELECT Fact_Unique_NHS_Identifier AS who, Time_Tm_End_Date AS dt, COUNT(*) AS rows
  FROM staff_snapshots GROUP BY 1, 2 HAVING COUNT(*) >= 2
), d AS (
  SELECT Fact_Unique_NHS_Identifier AS who, Time_Tm_End_Date AS dt, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM staff_snapshots) t GROUP BY 1, 2
)
SELECT g.who AS Fact_Unique_NHS_Identifier, g.dt AS Time_Tm_End_Date, g.rows, d.distinct_rows
FROM g JOIN d ON g.who IS NOT DISTINCT FROM d.who AND g.dt IS NOT DISTINCT FROM d.dt
