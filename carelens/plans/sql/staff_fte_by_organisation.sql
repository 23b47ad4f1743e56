-- Headcount and WTE per organisation and snapshot date over distinct rows.
SELECT Org_Ocs_Code, Time_Tm_End_Date, COUNT(DISTINCT Fact_Unique_NHS_Identifier) AS headcount,
  CAST(SUM(Fact_Contracted_WTE) AS DECIMAL(19,5)) AS fte
FROM (SELECT DISTINCT * FROM staff_snapshots) s GROUP BY 1, 2
