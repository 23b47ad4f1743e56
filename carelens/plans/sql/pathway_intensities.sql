-- Each pathway's contact counts, milestone dates and class. A course is two or more
-- treatment contacts of one intensity: the courses a pathway had decide its class,
-- and their first dates do where it had both.
WITH contact AS (
  SELECT *, AppType <> '01' AS treats, intensity = 0 AS low, intensity = 1 AS high
  FROM ({care_contact_intensities})
), pathway AS (
  SELECT Person_ID, PathwayID,
    count(DISTINCT Unique_CareContactID) FILTER (treats) AS contacts,
    count(DISTINCT Unique_CareContactID) FILTER (treats AND low) AS low_intensity_contacts,
    count(DISTINCT Unique_CareContactID) FILTER (treats AND high) AS high_intensity_contacts,
    min(CareContDate) FILTER (AppType IN ('01', '03')) AS assessment_date,
    min(CareContDate) AS first_contact,
    min(CareContDate) FILTER (low) AS low_intensity_first_date,
    min(CareContDate) FILTER (high) AS high_intensity_first_date
  FROM contact GROUP BY ALL
), one_course (low_course, high_course, class) AS (
  VALUES (false, false, 'did not start treatment'), (true, false, 'low'), (false, true, 'high')
), both_courses (high_came_later, class) AS (
  VALUES (true, 'stepped'), (false, 'high')
)
SELECT Person_ID, PathwayID, coalesce(one_course.class, both_courses.class, 'unassigned') AS therapy_intensity,
  pathway.* EXCLUDE (Person_ID, PathwayID)
FROM pathway
LEFT JOIN one_course ON low_course = (low_intensity_contacts > 1) AND high_course = (high_intensity_contacts > 1)
LEFT JOIN both_courses ON high_came_later = (high_intensity_first_date > low_intensity_first_date)
