-- uses: typed_lines
SELECT customer_id,
       first(customer_id) OVER (
           PARTITION BY lower(trim(customer_id, ' ')) ORDER BY count(*) DESC, customer_id) AS usual_id,
       count(*) AS line_count, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue_gross
FROM typed_lines WHERE trim(customer_id, ' ') <> ''
GROUP BY customer_id
QUALIFY customer_id <> usual_id
