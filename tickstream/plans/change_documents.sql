-- Whole trade documents carried by the trade collection's change events.
SELECT token, operationType AS operation_type,
       CASE WHEN json_valid(documentKey) AND json_type(json_extract(documentKey, '$._id."$oid"')) = 'VARCHAR'
            THEN json_extract_string(documentKey, '$._id."$oid"') END AS doc_id,
       wallTime AS wall_time, fullDocument AS document
FROM change_events WHERE ns.db = 'bourse' AND ns.coll = 'fills' AND fullDocument IS NOT NULL
