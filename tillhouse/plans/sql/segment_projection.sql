-- uses: segment_migration
WITH RECURSIVE names AS (
    SELECT unnest(['Champions', 'Loyal', 'New', 'At Risk', 'Lost', 'Potential']) AS name),
chances AS (
    SELECT a.name AS origin, b.name AS target,
           if(EXISTS (FROM segment_migration WHERE from_segment = a.name),
              coalesce((SELECT share_of_from FROM segment_migration
                        WHERE from_segment = a.name AND to_segment = b.name), 0),
              (a.name = b.name)::DOUBLE) AS chance
    FROM names AS a, names AS b),
periods AS (
    SELECT 0 AS period_no, name AS rfm_segment,
           coalesce(sum(customers), 0)::DOUBLE AS expected_customers
    FROM names LEFT JOIN segment_migration ON to_segment = name GROUP BY name
    UNION ALL
    SELECT period_no + 1, target, sum(expected_customers * chance)
    FROM periods JOIN chances ON origin = rfm_segment WHERE period_no < 12 GROUP BY ALL)
SELECT * FROM periods
