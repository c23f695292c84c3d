WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), r AS (SELECT route, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM b WHERE route IS NOT NULL GROUP BY route HAVING count(*) >= 50), ranked AS (SELECT CAST(row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, route) AS INTEGER) AS rank,
  route, total_bookings, conversion_rate, count(*) OVER () AS cnt FROM r)
SELECT 'all' AS section, rank, route, total_bookings, conversion_rate FROM ranked
UNION ALL SELECT 'top', rank, route, total_bookings, conversion_rate FROM ranked WHERE rank <= 15
UNION ALL SELECT 'bottom', rank, route, total_bookings, conversion_rate FROM ranked WHERE rank > cnt - 15
