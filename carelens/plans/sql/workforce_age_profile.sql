-- Year-end WTE, leaver WTE and headcount by profession and age band.
WITH f AS ({flow_analytics})
SELECT Time_Tm_End_Date, profession, modAgeBand, CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte,
  CAST(SUM(leaver) AS DECIMAL(19,5)) AS leavers, COUNT(DISTINCT Fact_Unique_NHS_Identifier) AS headcount
FROM f WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
GROUP BY 1, 2, 3
