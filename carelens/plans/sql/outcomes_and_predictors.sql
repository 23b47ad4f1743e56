-- The 45-column pathway feature table.
WITH pi AS ({pathway_intensities}),
persons AS ({person_level_predictors}),
init AS ({initial_scores}),
ls AS ({last_scores}),
org AS ({org_level_predictors})
SELECT p.Person_ID, p.PathwayID, p.therapy_intensity, p.contacts, p.low_intensity_contacts, p.high_intensity_contacts,
  p.assessment_date, p.first_contact, p.low_intensity_first_date, p.high_intensity_first_date,
  pe.Age_ReferralRequest_ReceivedDate, pe.Gender, pe.GenderIdentity, pe.GenderIdentitySameAtBirth,
  pe.IndicesOfDeprivationDecile, pe.IndicesOfDeprivationQuartile,
  i.OrgID_Provider, i.ReferralRequestReceivedDate, i.PresentingComplaintHigherCategory,
  i.PresentingComplaintLowerCategory, i.ADSM, i.ADSM_FirstScore, i.PHQ9_FirstScore, i.GAD_FirstScore,
  i.WASAS_HomeManagement_FirstScore, i.WASAS_PrivateLeisureActivities_FirstScore, i.WASAS_Relationships_FirstScore,
  i.WASAS_SocialLeisureActivities_FirstScore, i.WASAS_Work_FirstScore, i.WSAS_FirstScore,
  ls.ADSM_LastScore, ls.PHQ9_LastScore, ls.GAD_LastScore, ls.WASAS_HomeManagement_LastScore,
  ls.WASAS_PrivateLeisureActivities_LastScore, ls.WASAS_Relationships_LastScore,
  ls.WASAS_SocialLeisureActivities_LastScore, ls.WASAS_Work_LastScore, ls.WSAS_LastScore,
  CASE WHEN i.PresentingComplaint IS NULL OR i.PresentingComplaint IN ('Invalid Data supplied', 'Unspecified') THEN NULL
       WHEN i.PresentingComplaint = 'F411 - Generalised Anxiety Disorder' THEN 'generalised_anxiety_disorder'
       WHEN i.PresentingComplaint = 'Depression' THEN 'depression'
       WHEN i.PresentingComplaint = 'F431 - Post-traumatic stress disorder' THEN 'PTSD'
       WHEN i.PresentingComplaint = 'F401 - Social phobias' THEN 'social_anxiety'
       WHEN i.PresentingComplaint = 'F410 - Panic disorder [episodic paroxysmal anxiety]' THEN 'panic_disorder'
       WHEN i.PresentingComplaint = 'F42 - Obsessive-compulsive disorder' THEN 'OCD'
       WHEN i.PresentingComplaint = 'F452 Hypochondriacal Disorders' THEN 'health_anxiety_hypochondriasis'
       WHEN i.PresentingComplaint = 'F400 - Agoraphobia' THEN 'agoraphobia'
       WHEN i.PresentingComplaint = '83482000 Body Dysmorphic Disorder' THEN 'body_dysmorphic_disorder'
       WHEN i.PresentingComplaint = 'F412 - Mixed anxiety and depressive disorder' THEN 'mixed_anxiety_depression'
       WHEN i.PresentingComplaint = 'F402 - Specific (isolated) phobias' THEN 'specific_phobias'
       ELSE 'other' END AS PresentingComplaint,
  o.sessions_per_year, o.average_sessions_per_patient, o.proportion_stepped_up,
  o.high_intensity_sessions_per_year, o.low_intensity_sessions_per_year
FROM (SELECT *, {baseline_month} AS baseline_month FROM pi) p
LEFT JOIN persons pe ON p.Person_ID = pe.Person_ID
LEFT JOIN init i ON p.PathwayID = i.PathwayID AND p.baseline_month = i.RecordStartDate
LEFT JOIN ls ON p.PathwayID = ls.PathwayID
LEFT JOIN org o ON i.OrgID_Provider = o.OrgID_Provider
