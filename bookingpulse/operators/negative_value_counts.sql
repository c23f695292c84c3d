SELECT 'purchase_lead' AS column_name, count(*) FILTER (WHERE purchase_lead < 0) AS negative_count FROM booking_attempts
UNION ALL SELECT 'length_of_stay', count(*) FILTER (WHERE length_of_stay < 0) FROM booking_attempts
UNION ALL SELECT 'flight_duration', count(*) FILTER (WHERE flight_duration < 0 AND NOT (isnan(flight_duration) OR lower(CAST(flight_duration AS VARCHAR)) LIKE '%nan%')) FROM booking_attempts
UNION ALL SELECT 'num_passengers', count(*) FILTER (WHERE num_passengers < 0) FROM booking_attempts
UNION ALL SELECT 'flight_hour', count(*) FILTER (WHERE flight_hour < 0) FROM booking_attempts
