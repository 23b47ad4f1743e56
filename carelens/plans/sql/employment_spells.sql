-- Unbroken runs of consecutive quarter-end snapshots per staff member.
WITH d AS (
  SELECT DISTINCT Fact_Unique_NHS_Identifier AS who, Time_Tm_End_Date AS dt,
    year(Time_Tm_End_Date) * 4 + quarter(Time_Tm_End_Date) - 1 AS q
  FROM staff_snapshots
), o AS (
  SELECT *, LAG(q) OVER (PARTITION BY who ORDER BY dt) AS prev_q FROM d
), s AS (
  SELECT *, SUM(CASE WHEN prev_q IS NULL OR q - prev_q > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY who ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM o
)
SELECT who AS Fact_Unique_NHS_Identifier, CAST(spell AS INTEGER) AS spell_number, MIN(dt) AS spell_start,
  MAX(dt) AS spell_end, COUNT(*) AS snapshots
FROM s GROUP BY 1, 2
