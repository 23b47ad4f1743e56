-- Usable monthly records with record start date, WSAS total and presenting complaint.
SELECT CAST(DATE '1900-04-01' + TO_MONTHS(Unique_MonthID - 1) AS DATE) AS RecordStartDate,
  Unique_MonthID, OrgID_Provider, PathwayID, Person_ID, Unique_ServiceRequestID, ReferralRequestReceivedDate,
  CompletedTreatment_Flag, Recovery_Flag, Caseness_Flag, ADSM, ADSM_FirstScore, PHQ9_FirstScore, GAD_FirstScore,
  WASAS_HomeManagement_FirstScore, WASAS_PrivateLeisureActivities_FirstScore, WASAS_Relationships_FirstScore,
  WASAS_SocialLeisureActivities_FirstScore, WASAS_Work_FirstScore,
  CAST(WASAS_HomeManagement_FirstScore + WASAS_PrivateLeisureActivities_FirstScore + WASAS_Relationships_FirstScore
       + WASAS_SocialLeisureActivities_FirstScore + WASAS_Work_FirstScore AS INTEGER) AS WSAS_FirstScore,
  PresentingComplaintHigherCategory, PresentingComplaintLowerCategory,
  CASE WHEN PresentingComplaintLowerCategory IS NULL THEN PresentingComplaintHigherCategory
       WHEN PresentingComplaintLowerCategory = 'Other F40-F43 code' THEN PresentingComplaintHigherCategory
       ELSE PresentingComplaintLowerCategory END AS PresentingComplaint
FROM referral_records WHERE UsePathway_Flag
