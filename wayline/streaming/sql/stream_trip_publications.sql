SELECT created_at_date::DATE AS publication_date, departure_country, count(*) FILTER (deleted_at_date IS NULL) AS num_publications,
       coalesce(sum(number_of_seats) FILTER (deleted_at_date IS NULL), 0)::BIGINT AS seats_offered, count(deleted_at_date) AS num_deleted
FROM trips
GROUP BY ALL
