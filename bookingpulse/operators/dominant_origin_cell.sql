WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), pairs AS (SELECT route, booking_origin, count(*) AS n,
  coalesce(sum(booking_complete), 0) AS k FROM b WHERE route IS NOT NULL AND booking_origin IS NOT NULL GROUP BY 1, 2)
SELECT route, booking_origin AS origin, n AS total, k AS completed FROM (SELECT *, row_number() OVER
  (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn FROM pairs) WHERE rn = 1
