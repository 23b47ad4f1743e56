-- Open pathways counted anew for every provider and calendar day, then summed up by month.
WITH opened AS (SELECT PathwayID, min(ReferralRequestReceivedDate) AS o FROM referral_records GROUP BY 1),
ended AS (
  SELECT PathwayID, DischargeDate AS c FROM discharge_records
  QUALIFY row_number() OVER (PARTITION BY PathwayID ORDER BY Unique_MonthID DESC, DischargeDate DESC NULLS LAST) = 1
), spans AS (
  SELECT DISTINCT r.OrgID_Provider AS prov, opened.PathwayID, o, c
  FROM referral_records r JOIN opened USING (PathwayID) LEFT JOIN ended ON ended.PathwayID = opened.PathwayID
  WHERE o IS NOT NULL AND (ended.PathwayID IS NULL OR c >= o)
), days AS (
  SELECT prov, CAST(unnest(generate_series(date_trunc('month', min(o)),
    (SELECT last_day(max(ReferralRequestReceivedDate)) FROM referral_records), INTERVAL 1 DAY)) AS DATE) AS d
  FROM spans GROUP BY 1
), daily AS (
  SELECT days.prov, d, count(*) FILTER (o <= d AND (c IS NULL OR c > d)) AS n, count(*) FILTER (o = d) AS came,
    count(*) FILTER (c = d) AS went
  FROM days JOIN spans ON days.prov IS NOT DISTINCT FROM spans.prov GROUP BY 1, 2
)
SELECT prov AS OrgID_Provider, CAST(date_trunc('month', d) AS DATE) AS month, arg_min(n - came + went, d) AS opening,
  sum(came) AS referred, sum(went) AS discharged, arg_max(n, d) AS closing, max(n) AS peak,
  arg_min(d, (-n, d)) AS peak_day, avg(n) AS mean_open
FROM daily GROUP BY 1, 2
