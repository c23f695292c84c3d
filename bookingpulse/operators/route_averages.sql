WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts) SELECT route, avg(purchase_lead) AS avg_purchase_lead, avg(length_of_stay) AS avg_length_of_stay,
  avg(CASE WHEN NOT (isnan(flight_duration) OR lower(CAST(flight_duration AS VARCHAR)) LIKE '%nan%') THEN flight_duration END) AS avg_flight_duration, count(booking_complete) AS outcome_count
FROM b WHERE route IS NOT NULL GROUP BY route
