-- Year-end joiners per profession and those leaving the workforce within a year.
WITH f AS ({flow_analytics}),
r AS (
  SELECT Time_Tm_End_Date, profession,
    COUNT(DISTINCT CASE WHEN joiner > 0 THEN Fact_Unique_NHS_Identifier END) AS joiners,
    CAST(SUM(joiner) AS DECIMAL(19,5)) AS joiner_fte,
    COUNT(DISTINCT CASE WHEN joiner > 0 AND leaver > 0 THEN Fact_Unique_NHS_Identifier END) AS leaving_joiners,
    CAST(SUM(CASE WHEN joiner > 0 AND leaver > 0 THEN leaver ELSE 0 END) AS DECIMAL(19,5)) AS leaving_joiner_fte
  FROM f WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
  GROUP BY 1, 2
)
SELECT *, CASE WHEN joiner_fte <> 0 THEN CAST(leaving_joiner_fte AS DOUBLE) / CAST(joiner_fte AS DOUBLE) END AS leaving_share
FROM r
