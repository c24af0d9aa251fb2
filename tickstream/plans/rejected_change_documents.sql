-- Trade-collection documents that cannot be summarised, with the reason.
WITH cdocs AS (
  SELECT token, operationType, wallTime, fullDocument,
         CASE WHEN json_valid(fullDocument) AND json_type(fullDocument) = 'OBJECT' THEN fullDocument END AS doc
  FROM change_events WHERE ns.db = 'bourse' AND ns.coll = 'fills' AND fullDocument IS NOT NULL
),
cstock AS (
  SELECT *, CASE WHEN doc IS NOT NULL THEN CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END END AS stock FROM cdocs
)
SELECT token, operationType AS operation_type,
       CASE WHEN doc IS NULL THEN 'not_object' ELSE 'no_stock' END AS reason,
       fullDocument AS document
FROM cstock WHERE doc IS NULL OR stock IS NULL
