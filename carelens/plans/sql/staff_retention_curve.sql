-- Kaplan-Meier share of new staff still employed after each number of quarters.
WITH spell AS (
  SELECT s.*, (SELECT max(profession) FROM staff_snapshots r
               WHERE r.Fact_Unique_NHS_Identifier = s.Fact_Unique_NHS_Identifier
                 AND r.Time_Tm_End_Date = s.spell_start) AS profession,
    date_diff('quarter', spell_start, spell_end) + 1 AS quarters,
    spell_end = (SELECT max(Time_Tm_End_Date) FROM staff_snapshots) AS still_here
  FROM ({employment_spells}) s WHERE spell_start > (SELECT min(Time_Tm_End_Date) FROM staff_snapshots)
), lasted AS (
  SELECT profession, quarters, count(*) FILTER (NOT still_here) AS ended, count(*) FILTER (still_here) AS running
  FROM spell GROUP BY ALL
), risk AS (
  SELECT *, sum(ended + running) OVER (PARTITION BY profession ORDER BY quarters DESC) AS at_risk FROM lasted
)
SELECT profession, quarters, at_risk, ended, running,
  product(1 - ended / at_risk) OVER (PARTITION BY profession ORDER BY quarters) AS retention
FROM risk
