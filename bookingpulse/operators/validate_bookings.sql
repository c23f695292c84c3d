WITH neg AS (
  SELECT 'negative_values' AS "check", c AS column_name, CAST(NULL AS VARCHAR) AS value, n AS n_rows FROM (
    SELECT 'purchase_lead' AS c, count(*) FILTER (WHERE purchase_lead < 0) AS n FROM booking_attempts
    UNION ALL SELECT 'length_of_stay', count(*) FILTER (WHERE length_of_stay < 0) FROM booking_attempts
    UNION ALL SELECT 'flight_duration', count(*) FILTER (WHERE flight_duration < 0 AND NOT (isnan(flight_duration) OR lower(CAST(flight_duration AS VARCHAR)) LIKE '%nan%')) FROM booking_attempts
    UNION ALL SELECT 'num_passengers', count(*) FILTER (WHERE num_passengers < 0) FROM booking_attempts
    UNION ALL SELECT 'flight_hour', count(*) FILTER (WHERE flight_hour < 0) FROM booking_attempts) WHERE n > 0),
cat AS (
  SELECT 'invalid_categories' AS "check", 'sales_channel' AS column_name, sales_channel AS value, count(*) AS n_rows FROM booking_attempts
    WHERE sales_channel IS NULL OR sales_channel NOT IN ('Internet', 'Mobile') GROUP BY 3
  UNION ALL SELECT 'invalid_categories', 'trip_type', trip_type, count(*) FROM booking_attempts
    WHERE trip_type IS NULL OR trip_type NOT IN ('RoundTrip', 'OneWay', 'CircleTrip') GROUP BY 3
  UNION ALL SELECT 'invalid_categories', 'flight_day', flight_day, count(*) FROM booking_attempts
    WHERE flight_day IS NULL OR flight_day NOT IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun') GROUP BY 3),
bin AS (
  SELECT 'invalid_binary_columns' AS "check", 'wants_extra_baggage' AS column_name, CAST(wants_extra_baggage AS VARCHAR) AS value, count(*) AS n_rows
    FROM booking_attempts WHERE wants_extra_baggage IS NULL OR wants_extra_baggage NOT IN (0, 1) GROUP BY 3
  UNION ALL SELECT 'invalid_binary_columns', 'wants_preferred_seat', CAST(wants_preferred_seat AS VARCHAR), count(*)
    FROM booking_attempts WHERE wants_preferred_seat IS NULL OR wants_preferred_seat NOT IN (0, 1) GROUP BY 3
  UNION ALL SELECT 'invalid_binary_columns', 'wants_in_flight_meals', CAST(wants_in_flight_meals AS VARCHAR), count(*)
    FROM booking_attempts WHERE wants_in_flight_meals IS NULL OR wants_in_flight_meals NOT IN (0, 1) GROUP BY 3
  UNION ALL SELECT 'invalid_binary_columns', 'booking_complete', CAST(booking_complete AS VARCHAR), count(*)
    FROM booking_attempts WHERE booking_complete IS NULL OR booking_complete NOT IN (0, 1) GROUP BY 3),
dup AS (
  SELECT 'duplicates' AS "check", CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value,
    (SELECT count(*) FROM booking_attempts) - (SELECT count(*) FROM (SELECT DISTINCT num_passengers, sales_channel, trip_type,
      purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat,
      wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts)) AS n_rows),
findings AS (
  SELECT *, 'FAILED' AS status FROM (SELECT * FROM neg UNION ALL SELECT * FROM cat UNION ALL SELECT * FROM bin
    UNION ALL SELECT * FROM dup WHERE n_rows > 0)),
checks AS (SELECT * FROM (VALUES ('negative_values'), ('invalid_categories'), ('duplicates'), ('invalid_binary_columns')) t("check"))
SELECT * FROM findings
UNION ALL
SELECT "check", CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), 'PASSED' FROM checks
WHERE "check" NOT IN (SELECT "check" FROM findings)
