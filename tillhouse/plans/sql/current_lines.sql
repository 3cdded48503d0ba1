-- The lines that no later delivery has replaced.
-- uses: typed_lines
SELECT DISTINCT * FROM typed_lines
QUALIFY order_id IS NULL OR lineitem_id IS NULL
     OR ingest_dt = max(ingest_dt) OVER (PARTITION BY order_id, lineitem_id)
