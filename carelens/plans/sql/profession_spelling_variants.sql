-- Professions written in several ways once trimmed and lower-cased.
WITH s AS (
  SELECT profession, lower(regexp_replace(profession, '^\s+|\s+$', '', 'g')) AS normal_profession, COUNT(*) AS n
  FROM staff_snapshots WHERE profession IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY normal_profession ORDER BY n DESC, profession) AS rk FROM s
)
SELECT normal_profession, COUNT(*) AS spellings, SUM(n) AS rows, MAX(CASE WHEN rk = 1 THEN profession END) AS main_spelling
FROM r GROUP BY 1 HAVING COUNT(*) >= 2
