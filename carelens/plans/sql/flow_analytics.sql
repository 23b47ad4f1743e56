-- The flows that each transition row takes part in, then its WTE under each of them.
-- An unknown condition counts as not met.
WITH flow AS (
  SELECT *,
    profession_From_Yearly_Working = profession AS same_before,
    profession_To_Yearly_Working = profession AS same_after,
    newly_qualified_check OR international_recruit_check AS from_outside,
    coalesce(['Under 55', '55+'][1 + (Derived_Age_In_Years > 54)::INT], '') AS modAgeBand,
    Occ_Occupation_Code_From_Yearly_Working IS NULL AS joiner,
    newly_qualified_check AS joiner_NQ,
    international_recruit_check AND NOT joiner_NQ AS joiner_IR,
    joiner AND NOT from_outside AS joiner_WLM,
    same_before AS remainer,
    same_after AS stayer,
    NOT (same_before OR from_outside) AS churn_joiner,
    NOT same_after AS churn_leaver,
    Occ_Occupation_Code_To_Yearly_Working IS NULL AS leaver,
    leaver AND modAgeBand = '55+' AS leaver55andOver,
    leaver AND modAgeBand = 'Under 55' AS leaverUnder55
  FROM ({yearly_transitions})
)
SELECT Time_Tm_End_Date, Fact_Unique_NHS_Identifier, Fact_Contracted_WTE,
  COLUMNS('^profession'), COLUMNS('^Occ_'), COLUMNS('^Org_'), modAgeBand,
  if(COLUMNS('^(joiner|remainer|stayer|churn|leaver)'), Fact_Contracted_WTE, 0)::DECIMAL(9, 5) AS '\0'
FROM flow
