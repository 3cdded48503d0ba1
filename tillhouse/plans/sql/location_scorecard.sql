-- uses: location_performance, location_retention
SELECT * FROM location_performance LEFT JOIN location_retention USING (restaurant_id)
ORDER BY revenue_net DESC NULLS LAST, restaurant_id NULLS LAST
