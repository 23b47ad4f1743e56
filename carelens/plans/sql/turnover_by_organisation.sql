-- Year-end WTE leaving the workforce or the organisation, and its share of WTE.
WITH f AS ({flow_analytics}),
g AS (
  SELECT Org_Ocs_Code, Time_Tm_End_Date, SUM(Fact_Contracted_WTE) AS fte, SUM(leaver) AS leavers,
    SUM(CASE WHEN Org_Ocs_Code_To_Yearly_Working IS NOT NULL AND Org_Ocs_Code_To_Yearly_Working <> Org_Ocs_Code
             THEN Fact_Contracted_WTE END) AS moved_out
  FROM f WHERE month(Time_Tm_End_Date) = 3 AND day(Time_Tm_End_Date) = 31
  GROUP BY 1, 2
)
SELECT Org_Ocs_Code, Time_Tm_End_Date, CAST(fte AS DECIMAL(19,5)) AS fte, CAST(leavers AS DECIMAL(19,5)) AS leavers,
  CAST(moved_out AS DECIMAL(19,5)) AS moved_out,
  CASE WHEN fte <> 0 THEN CAST(COALESCE(leavers, 0) + COALESCE(moved_out, 0) AS DOUBLE) / CAST(fte AS DOUBLE) END AS turnover_rate
FROM g
