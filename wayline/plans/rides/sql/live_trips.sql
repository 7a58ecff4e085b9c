SELECT * FROM trips WHERE deleted_at_date IS NULL
