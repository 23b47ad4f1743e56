-- Per provider and first-contact month, pathways in each intensity class and their share.
WITH f AS (SELECT *, CAST(date_trunc('month', first_contact) AS DATE) AS first_month FROM ({outcomes_and_predictors}) x),
c AS (SELECT OrgID_Provider, first_month, therapy_intensity, COUNT(DISTINCT PathwayID) AS pathways FROM f GROUP BY 1, 2, 3),
t AS (SELECT OrgID_Provider, first_month, COUNT(DISTINCT PathwayID) AS total FROM f GROUP BY 1, 2)
SELECT c.OrgID_Provider, c.first_month, c.therapy_intensity, c.pathways, CAST(c.pathways AS DOUBLE) / NULLIF(t.total, 0) AS share
FROM c JOIN t ON c.OrgID_Provider IS NOT DISTINCT FROM t.OrgID_Provider AND c.first_month IS NOT DISTINCT FROM t.first_month
