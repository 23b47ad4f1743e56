-- One row per referral record and score column holding an out-of-range score.
WITH u AS (
  UNPIVOT (SELECT PathwayID, Unique_MonthID, PHQ9_FirstScore, GAD_FirstScore, WASAS_HomeManagement_FirstScore,
      WASAS_PrivateLeisureActivities_FirstScore, WASAS_Relationships_FirstScore, WASAS_SocialLeisureActivities_FirstScore,
      WASAS_Work_FirstScore, PHQ9_LastScore, GAD_LastScore, WASAS_HomeManagement_LastScore,
      WASAS_PrivateLeisureActivities_LastScore, WASAS_Relationships_LastScore, WASAS_SocialLeisureActivities_LastScore,
      WASAS_Work_LastScore FROM referral_records)
  ON COLUMNS(* EXCLUDE (PathwayID, Unique_MonthID)) INTO NAME score_column VALUE score
)
SELECT PathwayID, Unique_MonthID, score_column, score FROM u
WHERE score < 0
   OR (score_column LIKE 'PHQ9%' AND score > 27)
   OR (score_column LIKE 'GAD%' AND score > 21)
   OR (score_column LIKE 'WASAS%' AND score > 8)
