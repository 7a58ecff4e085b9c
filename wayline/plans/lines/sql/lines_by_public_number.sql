SELECT *
FROM transit_lines
WHERE line_public_number IN ('1', '7', 'N7') AND load_timestamp::DATE BETWEEN DATE '2022-12-12' AND DATE '2022-12-16'
