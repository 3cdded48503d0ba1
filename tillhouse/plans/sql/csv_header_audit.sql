-- uses: csv_headers, csv_records
SELECT dataset, ingest_dt, file_name, len(names)::INTEGER AS header_fields,
       len(list_filter(given, lambda name, i: name <> names[i]))::INTEGER AS renamed_fields,
       coalesce(array_to_string(list_sort(list_filter(required, lambda r: r NOT IN names)), ','), '')
           AS missing_columns,
       list_unique(names) < len(names) AS has_clash,
       CASE WHEN 'is_loyalty_member' IN names THEN 'is_loyalty_member'
            WHEN 'is_loyalty' IN names THEN 'is_loyalty' END AS loyalty_source,
       records, ragged_records, missing_columns = '' AND NOT has_clash AS usable
FROM (SELECT h.*, count(fields) AS records,
             count(*) FILTER (len(fields) <> len(names)) AS ragged_records
      FROM csv_headers AS h LEFT JOIN csv_records USING (dataset, ingest_dt, file_name)
      GROUP BY ALL)
