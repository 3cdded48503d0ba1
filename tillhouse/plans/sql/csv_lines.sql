-- The archived CSV lines split into unquoted fields.
SELECT *, line_no = min(line_no) OVER (PARTITION BY dataset, ingest_dt, file_name) AS is_header,
       list_transform(regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                      lambda f: if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f)) AS fields
FROM bronze_csv_lines
WHERE dataset IN ('order_items', 'order_item_options')
