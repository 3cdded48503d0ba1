-- The CSV lines that are records.
-- uses: csv_lines, csv_headers
SELECT dataset, ingest_dt, file_name, fields
FROM csv_lines WHERE NOT is_header AND trim(line_text, ' ') <> ''
