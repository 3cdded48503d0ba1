-- uses: csv_order_facts
SELECT * EXCLUDE (exact) FROM csv_order_facts WHERE NOT exact
