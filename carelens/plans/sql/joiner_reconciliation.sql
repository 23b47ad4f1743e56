-- Per snapshot date, classified joiners' WTE against the sum of the joiner categories.
WITH f AS ({flow_analytics})
SELECT Time_Tm_End_Date AS time_tm_end_date,
  CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS joiner_fte,
  CAST(SUM(joiner_NQ + joiner_IR + joiner_WLM + churn_joiner) AS DECIMAL(19,5)) AS joiner_columns_sum,
  COALESCE(SUM(joiner_NQ + joiner_IR + joiner_WLM + churn_joiner) = SUM(Fact_Contracted_WTE), FALSE) AS "check"
FROM f
WHERE joiner_NQ > 0 OR joiner_IR > 0 OR joiner_WLM > 0 OR churn_joiner > 0
GROUP BY Time_Tm_End_Date
ORDER BY Time_Tm_End_Date DESC
