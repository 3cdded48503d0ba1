-- The records of each accepted CSV day with their fields by name, once with strict (`exact`)
-- headers and once with tolerant ones.
-- uses: csv_records
WITH files AS (
    SELECT dataset, ingest_dt, file_name, exact, if(exact, given, names) AS header,
           list_filter(header, lambda n: len(list_filter(header, lambda o: o = n)) = 1) AS present,
           list_has_all(present, required) AND (exact OR len(present) = len(header)) AS usable
    FROM csv_headers, unnest([true, false]) AS policy(exact)),
accepted AS (
    SELECT exact, ingest_dt FROM files WHERE dataset = 'order_items'
    GROUP BY ALL HAVING bool_and(usable))
SELECT exact, dataset, ingest_dt, present,
       map(present, list_transform(present, lambda n: nullif(fields[list_position(header, n)], '')))
           AS field
FROM csv_records JOIN files USING (dataset, ingest_dt, file_name)
SEMI JOIN accepted USING (exact, ingest_dt)
WHERE usable OR exact
