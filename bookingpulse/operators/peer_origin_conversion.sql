WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), seen AS (SELECT DISTINCT booking_origin FROM b WHERE booking_origin IS NOT NULL
  AND route IN (SELECT route FROM route_watchlist WHERE list_name = 'zero_conversion_review'))
SELECT booking_origin, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM b
WHERE booking_origin IN (SELECT booking_origin FROM seen) GROUP BY 1 ORDER BY conversion_rate DESC NULLS LAST, booking_origin
