-- The options that no later delivery has replaced.
-- uses: typed_options
SELECT DISTINCT * FROM typed_options
QUALIFY order_id IS NULL OR lineitem_id IS NULL
     OR ingest_dt = max(ingest_dt)
            OVER (PARTITION BY order_id, lineitem_id, option_group_name, option_name)
