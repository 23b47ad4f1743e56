-- Rows counted both as wider-labour-market joiner and as churn joiner.
WITH f AS ({flow_analytics})
SELECT Time_Tm_End_Date, Fact_Unique_NHS_Identifier, Fact_Contracted_WTE, profession, profession_From_Yearly_Working,
  CAST(joiner_WLM + joiner_NQ + joiner_IR + churn_joiner - Fact_Contracted_WTE AS DECIMAL(12,5)) AS overcount
FROM f WHERE joiner_WLM > 0 AND churn_joiner > 0
