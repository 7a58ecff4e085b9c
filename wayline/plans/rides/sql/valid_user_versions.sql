-- The delivered user rows that meet the model once defaults are filled in.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(phone_confirmed, false) AS phone_confirmed,
        coalesce(email_confirmed, false) AS email_confirmed,
        coalesce(identity_document_confirmed, false) AS identity_document_confirmed,
        coalesce(discussion_preference_level, 2) AS discussion_preference_level,
        coalesce(music_preference_level, 2) AS music_preference_level,
        coalesce(smoking_preference_level, 2) AS smoking_preference_level,
        coalesce(animal_preference_level, 2) AS animal_preference_level,
        coalesce(vaccinal_pass_preference_level, 2) AS vaccinal_pass_preference_level)
    FROM user_feed
)
SELECT * FROM filled
WHERE COLUMNS(* EXCLUDE (gender, profile_picture, minibio, deleted_at_date)) IS NOT NULL
  AND COLUMNS('_preference_level$') BETWEEN 1 AND 3 AND vaccinal_pass_preference_level <= 2
