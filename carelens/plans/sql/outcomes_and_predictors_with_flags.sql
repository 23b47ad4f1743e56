-- The feature table with the outcome flags attached by pathway.
WITH f AS ({outcomes_and_predictors}),
o AS ({pathway_outcomes})
SELECT f.*, o.Caseness_Flag, o.CompletedTreatment_Flag, o.Recovery_Flag, o.ReliableImprovement_Flag
FROM f LEFT JOIN o ON f.PathwayID = o.PathwayID
