-- Distinct snapshot rows with the greatest profession, occupation and organisation a year either side.
WITH rows AS (SELECT DISTINCT * FROM staff_snapshots),
per_month AS (
  SELECT Fact_Unique_NHS_Identifier AS who, year(Time_Tm_End_Date) * 12 + month(Time_Tm_End_Date) AS period,
         MAX(profession) AS prof, MAX(Occ_Occupation_Code) AS occ, MAX(Org_Ocs_Code) AS org
  FROM rows GROUP BY 1, 2
)
SELECT r.Fact_Unique_NHS_Identifier, r.Time_Tm_End_Date, r.Fact_Contracted_WTE, r.profession,
  r.Occ_Occupation_Code, r.Org_Ocs_Code, r.Derived_Age_In_Years, r.newly_qualified_check,
  r.international_recruit_check,
  e.prof AS profession_From_Yearly_Working, l.prof AS profession_To_Yearly_Working,
  e.occ AS Occ_Occupation_Code_From_Yearly_Working, l.occ AS Occ_Occupation_Code_To_Yearly_Working,
  e.org AS Org_Ocs_Code_From_Yearly_Working, l.org AS Org_Ocs_Code_To_Yearly_Working
FROM rows r
LEFT JOIN per_month e ON e.who = r.Fact_Unique_NHS_Identifier
  AND e.period = year(r.Time_Tm_End_Date) * 12 + month(r.Time_Tm_End_Date) - 12
LEFT JOIN per_month l ON l.who = r.Fact_Unique_NHS_Identifier
  AND l.period = year(r.Time_Tm_End_Date) * 12 + month(r.Time_Tm_End_Date) + 12
