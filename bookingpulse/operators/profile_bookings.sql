SELECT column_name, data_type, missing, row_count, booking_complete_mean FROM (
SELECT 0 AS pos, 'num_passengers' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE num_passengers IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 1 AS pos, 'sales_channel' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE sales_channel IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 2 AS pos, 'trip_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE trip_type IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 3 AS pos, 'purchase_lead' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE purchase_lead IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 4 AS pos, 'length_of_stay' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE length_of_stay IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 5 AS pos, 'flight_hour' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE flight_hour IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 6 AS pos, 'flight_day' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE flight_day IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 7 AS pos, 'route' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE route IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 8 AS pos, 'booking_origin' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE booking_origin IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 9 AS pos, 'wants_extra_baggage' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE wants_extra_baggage IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 10 AS pos, 'wants_preferred_seat' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE wants_preferred_seat IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 11 AS pos, 'wants_in_flight_meals' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE wants_in_flight_meals IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 12 AS pos, 'flight_duration' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE flight_duration IS NULL OR (isnan(flight_duration) OR lower(CAST(flight_duration AS VARCHAR)) LIKE '%nan%')) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
UNION ALL SELECT 13 AS pos, 'booking_complete' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE booking_complete IS NULL) AS missing, count(*) AS row_count, avg(booking_complete) AS booking_complete_mean FROM booking_attempts
) ORDER BY pos
