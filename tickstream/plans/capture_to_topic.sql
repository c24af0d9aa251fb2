-- Topic messages of the trade collection's change documents.
SELECT token, 'tradecap.' || ns.db || '.' || ns.coll AS topic, documentKey AS key,
       '"' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(fullDocument, '\', '\\'), '"', '\"'), chr(0), '\u0000'), chr(1), '\u0001'), chr(2), '\u0002'), chr(3), '\u0003'), chr(4), '\u0004'), chr(5), '\u0005'), chr(6), '\u0006'), chr(7), '\u0007'), chr(8), '\u0008'), chr(9), '\u0009'), chr(10), '\u000a'), chr(11), '\u000b'), chr(12), '\u000c'), chr(13), '\u000d'), chr(14), '\u000e'), chr(15), '\u000f'), chr(16), '\u0010'), chr(17), '\u0011'), chr(18), '\u0012'), chr(19), '\u0013'), chr(20), '\u0014'), chr(21), '\u0015'), chr(22), '\u0016'), chr(23), '\u0017'), chr(24), '\u0018'), chr(25), '\u0019'), chr(26), '\u001a'), chr(27), '\u001b'), chr(28), '\u001c'), chr(29), '\u001d'), chr(30), '\u001e'), chr(31), '\u001f') || '"' AS value,
       wallTime AS timestamp
FROM change_events WHERE ns.db = 'bourse' AND ns.coll = 'fills' AND fullDocument IS NOT NULL
