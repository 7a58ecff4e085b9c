WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT pk_user_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM ride_users WHERE contains(email, '@')
    UNION ALL
    SELECT pk_user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM ride_users WHERE length(digits) >= 7
), hubs AS (
    SELECT pk_user_id, min(pk_user_id) OVER (PARTITION BY contact) AS hub FROM contacts
), links (a, b) AS MATERIALIZED (
    SELECT pk_user_id, hub FROM hubs WHERE pk_user_id <> hub UNION SELECT hub, pk_user_id FROM hubs WHERE pk_user_id <> hub
), reach (origin, pk_user_id) AS (
    -- Only an account smaller than all its neighbours can be the smallest of its group.
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = pk_user_id
), members AS (
    SELECT pk_user_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT pk_user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       first_value(pk_user_id) OVER (PARTITION BY group_id ORDER BY created_at_date, pk_user_id) AS oldest_user_id
FROM members JOIN ride_users USING (pk_user_id)
