WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), s AS (SELECT sales_channel, trip_type, route, booking_complete,
  CASE WHEN purchase_lead <= 7 THEN '1' ELSE '0' END AS last_minute FROM b),
r AS (SELECT route, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM s WHERE route IS NOT NULL
  GROUP BY route HAVING count(*) >= 50),
ranked AS (SELECT *, row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, route) AS rk, count(*) OVER () AS cnt FROM r)
SELECT 'overall' AS section, CAST(NULL AS VARCHAR) AS segment, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM s
UNION ALL SELECT 'channel', sales_channel, count(*), avg(booking_complete) FROM s GROUP BY 2
UNION ALL SELECT 'trip_type', trip_type, count(*), avg(booking_complete) FROM s GROUP BY 2
UNION ALL SELECT 'last_minute', last_minute, count(*), avg(booking_complete) FROM s GROUP BY 2
UNION ALL SELECT 'top_routes', route, total_bookings, conversion_rate FROM ranked WHERE rk <= 10
UNION ALL SELECT 'bottom_routes', route, total_bookings, conversion_rate FROM ranked WHERE rk > cnt - 10
