WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts), r AS (SELECT route, count(*) AS total_bookings,
  count(sales_channel) AS channelled, count(*) FILTER (WHERE sales_channel = 'Internet') AS internet,
  count(*) FILTER (WHERE sales_channel = 'Mobile') AS mobile, avg(purchase_lead) AS avg_purchase_lead,
  avg(length_of_stay) AS avg_length_of_stay, avg(CASE WHEN NOT (isnan(flight_duration) OR lower(CAST(flight_duration AS VARCHAR)) LIKE '%nan%') THEN flight_duration END) AS avg_flight_duration
  FROM b WHERE route IS NOT NULL GROUP BY route HAVING count(*) >= 50 AND coalesce(sum(booking_complete), 0) = 0),
pairs AS (SELECT route, booking_origin, count(*) AS n FROM b WHERE route IS NOT NULL AND booking_origin IS NOT NULL GROUP BY 1, 2),
best AS (SELECT route, booking_origin FROM (SELECT *, row_number() OVER (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn FROM pairs) WHERE rn = 1)
SELECT r.route, r.total_bookings, best.booking_origin AS dominant_origin,
  CASE WHEN internet > 0 THEN internet / channelled END AS internet_share,
  CASE WHEN mobile > 0 THEN mobile / channelled END AS mobile_share,
  avg_purchase_lead, avg_length_of_stay, avg_flight_duration FROM r LEFT JOIN best USING (route)
