-- Each procedure code with its frequency and the intensity it earns, as given and trimmed.
WITH g AS (
  SELECT CodeProcAndProcStatus AS code, COUNT(*) AS rows, COUNT(DISTINCT Unique_CareContactID) AS contacts
  FROM care_activities GROUP BY 1
)
SELECT code AS CodeProcAndProcStatus, rows, contacts,
  CASE WHEN code IN ('1127281000000100','1129471000000105','842901000000108','286711000000107','314034001',
     '449030000','933221000000107','1026131000000100','304891004','228557008','443730003') THEN 1
   WHEN code IN ('748051000000105','748101000000105','748041000000107','748091000000102','748061000000108',
     '702545008','1026111000000108','975131000000104') THEN 0 ELSE -1 END AS intensity,
  CASE WHEN trim(code) IN ('1127281000000100','1129471000000105','842901000000108','286711000000107','314034001',
     '449030000','933221000000107','1026131000000100','304891004','228557008','443730003') THEN 1
   WHEN trim(code) IN ('748051000000105','748101000000105','748041000000107','748091000000102','748061000000108',
     '702545008','1026111000000108','975131000000104') THEN 0 ELSE -1 END AS trimmed_intensity
FROM g
