SELECT *
FROM (UNPIVOT (SELECT pk_user_id, COLUMNS('_preference_level$') FROM ride_users)
      ON COLUMNS('_preference_level$') INTO NAME column_name VALUE bad_level)
WHERE bad_level NOT BETWEEN 1 AND CASE column_name WHEN 'vaccinal_pass_preference_level' THEN 2 ELSE 3 END
