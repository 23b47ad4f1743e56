-- Financial-year-end totals of WTE and every flow measure, per profession.
WITH f AS ({flow_analytics})
SELECT Time_Tm_End_Date, profession,
  CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte, CAST(SUM(joiner) AS DECIMAL(19,5)) AS joiners,
  CAST(SUM(joiner_WLM) AS DECIMAL(19,5)) AS WLM, CAST(SUM(joiner_NQ) AS DECIMAL(19,5)) AS NQ,
  CAST(SUM(joiner_IR) AS DECIMAL(19,5)) AS IR, CAST(SUM(remainer) AS DECIMAL(19,5)) AS remainers,
  CAST(SUM(stayer) AS DECIMAL(19,5)) AS stayers, CAST(SUM(leaver) AS DECIMAL(19,5)) AS leavers,
  CAST(SUM(leaver55andOver) AS DECIMAL(19,5)) AS leavers55andOver,
  CAST(SUM(leaverUnder55) AS DECIMAL(19,5)) AS leaversUnder55,
  CAST(SUM(churn_joiner) AS DECIMAL(19,5)) AS churn_joiners, CAST(SUM(churn_leaver) AS DECIMAL(19,5)) AS churn_leavers
FROM f
WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
GROUP BY Time_Tm_End_Date, profession
ORDER BY profession NULLS FIRST, Time_Tm_End_Date DESC
