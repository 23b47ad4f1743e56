-- Distinct dated events per pathway, numbered in order.
WITH event (PathwayID, event_date, place, event) AS (
  SELECT PathwayID, ReferralRequestReceivedDate, 1, 'referral' FROM referral_records
  UNION SELECT PathwayID, CareContDate, 2, 'assessment' FROM ({care_contact_intensities}) WHERE AppType = '01'
  UNION SELECT PathwayID, CareContDate, 4 - intensity, ['other', 'low', 'high'][intensity + 2]
    FROM ({care_contact_intensities}) WHERE AppType <> '01'
  UNION SELECT PathwayID, CareContDate, 6, 'missed' FROM care_contacts WHERE AttendOrDNACode = '3'
  UNION SELECT PathwayID, last[2], 7, 'discharge' FROM (
    SELECT PathwayID, max(row(Unique_MonthID, coalesce(DischargeDate, DATE '0001-01-01'))) AS last
    FROM discharge_records GROUP BY ALL)
)
SELECT PathwayID, row_number() OVER same AS event_number, event_date, event,
  event_date - lag(event_date) OVER same AS days_since_previous
FROM event WHERE event_date > DATE '0001-01-01'
WINDOW same AS (PARTITION BY PathwayID ORDER BY event_date, place)
