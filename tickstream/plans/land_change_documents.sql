-- Landed trade-collection documents stamped with the change time.
WITH cdocs AS (
  SELECT token, operationType, wallTime, fullDocument,
         CASE WHEN json_valid(fullDocument) AND json_type(fullDocument) = 'OBJECT' THEN fullDocument END AS doc
  FROM change_events WHERE ns.db = 'bourse' AND ns.coll = 'fills' AND fullDocument IS NOT NULL
),
cstock AS (
  SELECT *, CASE WHEN doc IS NOT NULL THEN CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END END AS stock FROM cdocs
)
SELECT token, CAST(wallTime AT TIME ZONE 'UTC' AS DATE) AS received_date,
       json_merge_patch(doc, json_object('received_time', strftime(wallTime AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'))) AS document
FROM cdocs WHERE doc IS NOT NULL
