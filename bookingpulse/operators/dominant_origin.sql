WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), pairs AS (SELECT route, booking_origin, count(*) AS n
  FROM b WHERE route IS NOT NULL AND booking_origin IS NOT NULL GROUP BY 1, 2),
best AS (SELECT route, booking_origin, n FROM (SELECT *, row_number() OVER (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn FROM pairs) WHERE rn = 1),
routes AS (SELECT DISTINCT route FROM b WHERE route IS NOT NULL)
SELECT routes.route, best.booking_origin, coalesce(best.n, 0) AS origin_bookings FROM routes LEFT JOIN best USING (route)
