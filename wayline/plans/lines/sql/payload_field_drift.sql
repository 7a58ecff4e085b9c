-- uses: plans.lines/line_fields
WITH counted AS (
    SELECT ds, field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS num_entries
    FROM line_fields
    GROUP BY ALL
)
SELECT *, min(ds) OVER (PARTITION BY field_name, json_type) AS first_ds,
       field_name IN ('LineName', 'TransportType', 'LinePublicNumber', 'DataOwnerCode', 'DestinationName50',
                      'LinePlanningNumber', 'LineDirection') AS is_known
FROM counted
