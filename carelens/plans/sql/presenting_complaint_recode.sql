-- Feature names of the presenting complaints of usable records.
WITH init AS ({initial_scores})
SELECT PresentingComplaint,
  CASE WHEN PresentingComplaint IS NULL OR PresentingComplaint IN ('Invalid Data supplied', 'Unspecified') THEN NULL
       WHEN PresentingComplaint = 'F411 - Generalised Anxiety Disorder' THEN 'generalised_anxiety_disorder'
       WHEN PresentingComplaint = 'Depression' THEN 'depression'
       WHEN PresentingComplaint = 'F431 - Post-traumatic stress disorder' THEN 'PTSD'
       WHEN PresentingComplaint = 'F401 - Social phobias' THEN 'social_anxiety'
       WHEN PresentingComplaint = 'F410 - Panic disorder [episodic paroxysmal anxiety]' THEN 'panic_disorder'
       WHEN PresentingComplaint = 'F42 - Obsessive-compulsive disorder' THEN 'OCD'
       WHEN PresentingComplaint = 'F452 Hypochondriacal Disorders' THEN 'health_anxiety_hypochondriasis'
       WHEN PresentingComplaint = 'F400 - Agoraphobia' THEN 'agoraphobia'
       WHEN PresentingComplaint = '83482000 Body Dysmorphic Disorder' THEN 'body_dysmorphic_disorder'
       WHEN PresentingComplaint = 'F412 - Mixed anxiety and depressive disorder' THEN 'mixed_anxiety_depression'
       WHEN PresentingComplaint = 'F402 - Specific (isolated) phobias' THEN 'specific_phobias'
       ELSE 'other' END AS complaint_name,
  COUNT(*) AS rows
FROM init GROUP BY PresentingComplaint
