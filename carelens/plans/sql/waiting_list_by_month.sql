-- Per provider and reporting-month end, referred pathways with no contact yet, and long waits.
WITH cci AS ({care_contact_intensities}),
span AS (SELECT MIN(Unique_MonthID) AS lo, MAX(Unique_MonthID) AS hi FROM referral_records),
months AS (
  SELECT m, last_day(CAST(DATE '1900-04-01' + to_months(CAST(m - 1 AS INTEGER)) AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(lo, hi)) AS m FROM span)
),
ref AS (SELECT PathwayID, MIN(ReferralRequestReceivedDate) AS referral_date FROM referral_records GROUP BY PathwayID),
first_month AS (
  SELECT PathwayID, MIN(Unique_MonthID) AS m0 FROM referral_records
  WHERE OrgID_Provider IS NOT NULL GROUP BY PathwayID
),
prov AS (
  SELECT r.PathwayID, MIN(r.OrgID_Provider) AS OrgID_Provider
  FROM referral_records r JOIN first_month f ON r.PathwayID = f.PathwayID AND r.Unique_MonthID = f.m0
  WHERE r.OrgID_Provider IS NOT NULL GROUP BY r.PathwayID
),
seen AS (SELECT PathwayID, MIN(CareContDate) AS first_contact FROM cci GROUP BY PathwayID),
waits AS (
  SELECT p.OrgID_Provider, mo.month_end, mo.month_end - r.referral_date AS wait
  FROM ref r
  JOIN prov p ON r.PathwayID = p.PathwayID
  LEFT JOIN seen s ON r.PathwayID = s.PathwayID
  JOIN months mo ON r.referral_date <= mo.month_end
   AND (s.first_contact IS NULL OR s.first_contact > mo.month_end)
  WHERE r.referral_date IS NOT NULL
)
SELECT OrgID_Provider, month_end, COUNT(*) AS waiting,
  COUNT(CASE WHEN wait > 42 THEN 1 END) AS waiting_over_6_weeks,
  COUNT(CASE WHEN wait > 126 THEN 1 END) AS waiting_over_18_weeks,
  AVG(wait) AS mean_wait_days
FROM waits GROUP BY OrgID_Provider, month_end
