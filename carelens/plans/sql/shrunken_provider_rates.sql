-- Providers' stepped-up and recovery rates, drawn towards the overall rate by a beta-binomial estimate.
WITH cases AS (
  SELECT DISTINCT 'recovered' AS measure, OrgID_Provider, PathwayID, coalesce(Recovery_Flag, false)::INT AS event
  FROM ({outcomes_and_predictors_with_flags})
  WHERE Caseness_Flag AND CompletedTreatment_Flag AND OrgID_Provider IS NOT NULL
  UNION ALL
  SELECT 'stepped_up', r.OrgID_Provider, i.PathwayID, max((i.therapy_intensity = 'stepped')::INT)
  FROM ({pathway_intensities}) i JOIN referral_records r ON i.PathwayID = r.PathwayID
  WHERE i.therapy_intensity IN ('stepped', 'low') AND r.OrgID_Provider IS NOT NULL
  GROUP BY r.OrgID_Provider, i.PathwayID
), counts AS (
  SELECT OrgID_Provider, measure, count(*) AS cases, sum(event)::BIGINT AS events, avg(event) AS rate FROM cases GROUP BY ALL
), overall AS (
  SELECT measure, count(*) AS units, sum(cases) AS n, sum(events) / sum(cases) AS p,
    sum(cases * cases) / sum(cases) AS typical, sum(cases * rate * (1 - rate)) AS inside FROM counts GROUP BY measure
), variances AS (
  SELECT o.measure, any_value(p) AS p, any_value((n - typical) / nullif(units - 1, 0)) AS size,
    sum(cases * (rate - p) ^ 2) / any_value(nullif(units - 1, 0)) AS msb, any_value(inside / nullif(n - units, 0)) AS msw
  FROM counts c JOIN overall o ON c.measure = o.measure GROUP BY o.measure
), spread AS (
  SELECT measure, p, greatest(0, least(1, coalesce((msb - msw) / nullif(msb + (size - 1) * msw, 0), 0))) AS rho FROM variances
), posterior AS (
  SELECT c.*, rho, CASE WHEN rho = 0 THEN p ELSE (events + p * (1 / rho - 1)) / (cases + 1 / rho - 1) END AS shrunken_rate
  FROM counts c JOIN spread s ON c.measure = s.measure
)
SELECT OrgID_Provider, measure, cases, events, rate, shrunken_rate,
  sqrt(shrunken_rate * (1 - shrunken_rate) * rho / (1 + cases * rho)) AS standard_error FROM posterior
