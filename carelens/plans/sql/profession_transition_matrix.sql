-- Year-end WTE and headcount from each earlier profession to each current profession.
WITH t AS ({yearly_transitions})
SELECT Time_Tm_End_Date, profession_From_Yearly_Working, profession,
  CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte, COUNT(DISTINCT Fact_Unique_NHS_Identifier) AS headcount
FROM t WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
GROUP BY 1, 2, 3
