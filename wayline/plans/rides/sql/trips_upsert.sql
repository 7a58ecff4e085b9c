-- uses: plans.rides/valid_trip_versions
SELECT * EXCLUDE (feed_id, received_at)
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM valid_trip_versions)
QUALIFY row_number() OVER (PARTITION BY pk_trip_id ORDER BY last_updated_at_date DESC, feed_id DESC NULLS FIRST) = 1
