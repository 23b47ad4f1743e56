-- Discharged pathways whose patient has a referral to another pathway within a year.
WITH pathway AS (
  SELECT PathwayID, min(ReferralRequestReceivedDate) AS referred, coalesce(bool_or(Recovery_Flag), false) AS recovered
  FROM referral_records GROUP BY ALL
), person AS (SELECT DISTINCT PathwayID, Person_ID FROM referral_records),
ended AS (
  SELECT PathwayID, DischargeDate, EndOfCareReason FROM discharge_records
  QUALIFY row_number() OVER (PARTITION BY PathwayID ORDER BY Unique_MonthID DESC,
    DischargeDate DESC NULLS LAST, EndOfCareReason DESC NULLS LAST) = 1
), outcome AS (
  SELECT e.PathwayID, e.EndOfCareReason, p.recovered, (
      SELECT min(o.referred - e.DischargeDate) FROM person a JOIN person b USING (Person_ID)
      JOIN pathway o ON o.PathwayID = b.PathwayID
      WHERE a.PathwayID = e.PathwayID AND b.PathwayID <> e.PathwayID
        AND o.referred - e.DischargeDate BETWEEN 1 AND 365) AS days
  FROM ended e JOIN pathway p USING (PathwayID)
  WHERE e.DischargeDate + 365 <= (SELECT max(ReferralRequestReceivedDate) FROM referral_records)
)
SELECT EndOfCareReason, recovered, count(*) AS discharged, count(days) AS returned,
  count(days) / count(*) AS return_rate, avg(days) AS mean_days_to_return
FROM outcome GROUP BY ALL
