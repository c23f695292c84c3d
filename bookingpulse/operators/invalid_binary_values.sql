SELECT 'wants_extra_baggage' AS column_name, wants_extra_baggage AS value, count(*) AS n_rows FROM booking_attempts WHERE wants_extra_baggage IS NULL OR wants_extra_baggage NOT IN (0, 1) GROUP BY 2
UNION ALL SELECT 'wants_preferred_seat' AS column_name, wants_preferred_seat AS value, count(*) AS n_rows FROM booking_attempts WHERE wants_preferred_seat IS NULL OR wants_preferred_seat NOT IN (0, 1) GROUP BY 2
UNION ALL SELECT 'wants_in_flight_meals' AS column_name, wants_in_flight_meals AS value, count(*) AS n_rows FROM booking_attempts WHERE wants_in_flight_meals IS NULL OR wants_in_flight_meals NOT IN (0, 1) GROUP BY 2
UNION ALL SELECT 'booking_complete' AS column_name, booking_complete AS value, count(*) AS n_rows FROM booking_attempts WHERE booking_complete IS NULL OR booking_complete NOT IN (0, 1) GROUP BY 2
