-- The delivered trip rows that meet the model.
SELECT * FROM trip_feed WHERE COLUMNS(* EXCLUDE (additional_information, deleted_at_date)) IS NOT NULL
