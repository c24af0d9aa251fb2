-- Every captured namespace with its topic, events, documents and time span.
SELECT ns.db AS db, ns.coll AS coll, 'tradecap.' || ns.db || '.' || ns.coll AS topic,
       count(*) AS events, count(fullDocument) AS documents,
       min(wallTime) AS first_time, max(wallTime) AS last_time
FROM change_events WHERE ns.db IS NOT NULL AND ns.coll IS NOT NULL
GROUP BY ns.db, ns.coll
