-- Share of year-end WTE leaving the workforce, or moving profession, within a year.
WITH s AS ({workforce_time_series})
SELECT Time_Tm_End_Date, profession, fte, leavers,
  CASE WHEN fte <> 0 THEN CAST(leavers AS DOUBLE) / CAST(fte AS DOUBLE) END AS leaver_rate,
  CASE WHEN fte <> 0 THEN CAST(churn_leavers AS DOUBLE) / CAST(fte AS DOUBLE) END AS churn_out_rate
FROM s
