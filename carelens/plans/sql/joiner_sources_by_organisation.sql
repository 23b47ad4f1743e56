-- Year-end joiner WTE per organisation by source.
WITH f AS ({flow_analytics})
SELECT Org_Ocs_Code, Time_Tm_End_Date, CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte,
  CAST(SUM(joiner) AS DECIMAL(19,5)) AS joiners, CAST(SUM(joiner_NQ) AS DECIMAL(19,5)) AS NQ,
  CAST(SUM(joiner_IR) AS DECIMAL(19,5)) AS IR, CAST(SUM(joiner_WLM) AS DECIMAL(19,5)) AS WLM,
  CAST(SUM(churn_joiner) AS DECIMAL(19,5)) AS churn_joiners
FROM f WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
GROUP BY 1, 2
