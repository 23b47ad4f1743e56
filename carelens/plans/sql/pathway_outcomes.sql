-- Outcome flags ever reached before reporting month 1492.
SELECT PathwayID, MAX(Caseness_Flag) AS Caseness_Flag, MAX(CompletedTreatment_Flag) AS CompletedTreatment_Flag,
       MAX(Recovery_Flag) AS Recovery_Flag, MAX(ReliableImprovement_Flag) AS ReliableImprovement_Flag
FROM referral_records WHERE Unique_MonthID < 1492 GROUP BY PathwayID
