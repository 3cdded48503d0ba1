SELECT column_name, row_count, row_count - facts.filled AS null_count,
       null_count / nullif(row_count, 0) AS null_rate,
       if(is_number, try_cast(facts.low AS DOUBLE), NULL) AS min_value,
       if(is_number, try_cast(facts.high AS DOUBLE), NULL) AS max_value
FROM (SELECT *, (SELECT count(*) FROM order_history) AS row_count,
             column_name IN ('revenue_gross', 'option_net', 'revenue_net', 'total_items') AS is_number
      FROM (UNPIVOT (SELECT {'filled': count(COLUMNS(*)), 'low': min(COLUMNS(*))::VARCHAR,
                             'high': max(COLUMNS(*))::VARCHAR} FROM order_history)
            ON COLUMNS(*) INTO NAME column_name VALUE facts))
