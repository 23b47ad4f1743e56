-- Pathways reported by more than one provider.
SELECT PathwayID, COUNT(DISTINCT OrgID_Provider) AS providers, COUNT(*) AS records,
  MIN(Unique_MonthID) AS first_month, MAX(Unique_MonthID) AS last_month
FROM referral_records GROUP BY 1 HAVING COUNT(DISTINCT OrgID_Provider) > 1
