-- Last scores of each pathway's latest usable record; ties broken by the scores, descending, nulls last.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY PathwayID ORDER BY Unique_MonthID DESC,
      ADSM_LastScore DESC NULLS LAST, PHQ9_LastScore DESC NULLS LAST, GAD_LastScore DESC NULLS LAST,
      WASAS_HomeManagement_LastScore DESC NULLS LAST, WASAS_PrivateLeisureActivities_LastScore DESC NULLS LAST,
      WASAS_Relationships_LastScore DESC NULLS LAST, WASAS_SocialLeisureActivities_LastScore DESC NULLS LAST,
      WASAS_Work_LastScore DESC NULLS LAST) AS rn
  FROM referral_records WHERE UsePathway_Flag
)
SELECT PathwayID, ADSM_LastScore, PHQ9_LastScore, GAD_LastScore, WASAS_HomeManagement_LastScore,
  WASAS_PrivateLeisureActivities_LastScore, WASAS_Relationships_LastScore, WASAS_SocialLeisureActivities_LastScore,
  WASAS_Work_LastScore,
  CAST(WASAS_HomeManagement_LastScore + WASAS_PrivateLeisureActivities_LastScore + WASAS_Relationships_LastScore
       + WASAS_SocialLeisureActivities_LastScore + WASAS_Work_LastScore AS INTEGER) AS WSAS_LastScore
FROM ranked WHERE rn = 1
