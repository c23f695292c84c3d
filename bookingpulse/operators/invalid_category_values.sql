SELECT 'sales_channel' AS column_name, sales_channel AS value, count(*) AS n_rows FROM booking_attempts
  WHERE sales_channel IS NULL OR sales_channel NOT IN ('Internet', 'Mobile') GROUP BY 2
UNION ALL SELECT 'trip_type', trip_type, count(*) FROM booking_attempts
  WHERE trip_type IS NULL OR trip_type NOT IN ('RoundTrip', 'OneWay', 'CircleTrip') GROUP BY 2
UNION ALL SELECT 'flight_day', flight_day, count(*) FROM booking_attempts
  WHERE flight_day IS NULL OR flight_day NOT IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun') GROUP BY 2
