-- uses: plans.rides/rides
WITH levels AS (
    SELECT pk_user_id, [discussion_preference_level, music_preference_level, smoking_preference_level,
                        animal_preference_level, vaccinal_pass_preference_level] AS levels
    FROM ride_users
), met AS (
    SELECT unnest(['discussion', 'music', 'smoking', 'animal', 'vaccinal_pass']) AS preference,
           unnest(d.levels) AS driver_level, unnest(p.levels) AS passenger_level
    FROM rides JOIN levels d ON d.pk_user_id = driver JOIN levels p ON p.pk_user_id = passenger
)
SELECT preference, driver_level, passenger_level, count(*) AS num_rides,
       count(*) / sum(count(*)) OVER (PARTITION BY preference) AS share
FROM met
GROUP BY preference, driver_level, passenger_level
