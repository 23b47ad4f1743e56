-- Yearly change in WTE per organisation and profession: staff of both dates in a full join.
WITH rows AS (
  SELECT DISTINCT * FROM staff_snapshots WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
), held AS (
  SELECT Fact_Unique_NHS_Identifier AS staff, Time_Tm_End_Date AS d, Org_Ocs_Code AS org, lower(trim(profession, ' ')) AS prof,
    sum(coalesce(Fact_Contracted_WTE, 0)) AS wte
  FROM rows GROUP BY ALL
), years AS (
  SELECT DISTINCT a.d AS year_end, b.d AS earlier FROM held a JOIN held b ON a.d = b.d + INTERVAL 1 YEAR
), late AS (SELECT year_end, held.* FROM years JOIN held ON d = year_end),
early AS (SELECT year_end, held.* FROM years JOIN held ON d = earlier),
pairs AS (
  SELECT coalesce(l.year_end, e.year_end) AS year_end, coalesce(l.staff, e.staff) AS staff,
    CASE WHEN l.staff IS NULL THEN e.org ELSE l.org END AS org, CASE WHEN l.staff IS NULL THEN e.prof ELSE l.prof END AS prof,
    l.wte AS late_wte, e.wte AS early_wte
  FROM late l FULL JOIN early e ON l.year_end = e.year_end AND l.staff = e.staff
    AND l.org IS NOT DISTINCT FROM e.org AND l.prof IS NOT DISTINCT FROM e.prof
), told AS (
  SELECT *, EXISTS (SELECT 1 FROM early e WHERE e.year_end = p.year_end AND e.staff = p.staff) AS was_staff,
    EXISTS (SELECT 1 FROM late l WHERE l.year_end = p.year_end AND l.staff = p.staff) AS is_staff
  FROM pairs p
)
SELECT year_end, org AS Org_Ocs_Code, prof AS profession, coalesce(sum(early_wte), 0) AS opening,
  coalesce(sum(late_wte) FILTER (early_wte IS NULL AND NOT was_staff), 0) AS joined,
  coalesce(sum(late_wte) FILTER (early_wte IS NULL AND was_staff), 0) AS moved_in,
  coalesce(sum(early_wte) FILTER (late_wte IS NULL AND NOT is_staff), 0) AS departed,
  coalesce(sum(early_wte) FILTER (late_wte IS NULL AND is_staff), 0) AS moved_out,
  coalesce(sum(late_wte - early_wte), 0) AS hours_change, coalesce(sum(late_wte), 0) AS closing
FROM told GROUP BY 1, 2, 3
