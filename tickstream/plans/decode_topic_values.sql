-- Each trade-topic message's encoding and decoded document.
WITH msgs AS (
  SELECT partition, "offset", timestamp, value IS NULL AS is_null,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
  FROM topic_messages WHERE topic = 'tradecap.bourse.fills'
),
parsed AS (
  SELECT *,
         CASE WHEN json_valid(raw) THEN json_type(raw) END AS t1,
         CASE WHEN json_valid(raw) AND json_type(raw) = 'VARCHAR' THEN json_extract_string(raw, '$') END AS inner_text
  FROM msgs
),
classified AS (
  SELECT *,
         CASE WHEN t1 = 'OBJECT' THEN 'plain'
              WHEN inner_text IS NOT NULL AND json_valid(inner_text) AND json_type(inner_text) = 'OBJECT' THEN 'double' END AS encoding
  FROM parsed
),
docs AS (
  SELECT *, CASE encoding WHEN 'plain' THEN raw WHEN 'double' THEN inner_text END AS doc FROM classified
),
outcomes AS (
  SELECT *,
         CASE WHEN doc IS NOT NULL THEN CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END END AS stock,
         CASE WHEN is_null THEN 'null_value'
              WHEN doc IS NOT NULL AND (CASE WHEN json_type(json_extract(doc, '$."stock"')) = 'VARCHAR' THEN json_extract_string(doc, '$."stock"') WHEN json_type(json_extract(doc, '$."stock"')) IN ('NULL') THEN NULL ELSE CAST(json_extract(doc, '$."stock"') AS VARCHAR) END) IS NOT NULL THEN 'accepted'
              WHEN doc IS NOT NULL THEN 'no_stock'
              WHEN t1 IS NULL THEN 'not_json'
              ELSE 'not_object' END AS outcome
  FROM docs
)
SELECT partition, "offset", encoding, doc AS document FROM outcomes
