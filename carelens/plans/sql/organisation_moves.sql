-- Year-end staff in another organisation than a year earlier, by origin and destination.
WITH t AS ({yearly_transitions})
SELECT Time_Tm_End_Date, Org_Ocs_Code_From_Yearly_Working, Org_Ocs_Code,
  COUNT(DISTINCT Fact_Unique_NHS_Identifier) AS movers, CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte
FROM t WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
  AND Org_Ocs_Code_From_Yearly_Working IS NOT NULL AND Org_Ocs_Code IS NOT NULL
  AND Org_Ocs_Code_From_Yearly_Working <> Org_Ocs_Code
GROUP BY 1, 2, 3
