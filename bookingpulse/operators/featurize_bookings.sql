WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), pop AS (SELECT route, count(*) AS route_popularity FROM b WHERE route IS NOT NULL GROUP BY route)
SELECT b.num_passengers, b.sales_channel, b.trip_type, b.purchase_lead, b.length_of_stay, b.flight_hour, b.flight_day,
  b.route, b.booking_origin, b.wants_extra_baggage, b.wants_preferred_seat, b.wants_in_flight_meals,
  b.flight_duration, b.booking_complete,
  CASE WHEN b.purchase_lead <= 7 THEN 1 ELSE 0 END AS is_last_minute_booking,
  CASE WHEN b.flight_day IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS is_weekend_flight,
  CAST(b.wants_extra_baggage + b.wants_preferred_seat + b.wants_in_flight_meals AS INTEGER) AS total_extras_selected,
  pop.route_popularity,
  CASE WHEN NOT (isnan(b.flight_duration) OR lower(CAST(b.flight_duration AS VARCHAR)) LIKE '%nan%') AND b.flight_duration >= 8 THEN 1 ELSE 0 END AS is_long_haul
FROM b LEFT JOIN pop ON b.route = pop.route
