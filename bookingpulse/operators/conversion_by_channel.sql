WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts) SELECT sales_channel, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM b  GROUP BY sales_channel  ORDER BY conversion_rate DESC NULLS LAST, sales_channel NULLS LAST
