-- uses: plans.rides/valid_user_versions
SELECT * EXCLUDE (feed_id, received_at)
FROM (SELECT * FROM ride_users UNION ALL BY NAME SELECT * FROM valid_user_versions)
QUALIFY row_number() OVER (PARTITION BY pk_user_id ORDER BY last_updated_at_date DESC, feed_id DESC NULLS FIRST) = 1
