WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts) SELECT CASE WHEN purchase_lead <= 7 THEN 1 ELSE 0 END AS is_last_minute_booking, count(*) AS total_bookings, avg(booking_complete) AS conversion_rate FROM b GROUP BY 1
