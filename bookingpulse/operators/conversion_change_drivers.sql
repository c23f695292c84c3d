WITH b AS (
  SELECT DISTINCT date_trunc('week', captured_at AT TIME ZONE 'UTC')::DATE AS week_start, num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin,
    wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, CASE WHEN isnan(flight_duration) OR lower(flight_duration::VARCHAR) LIKE '%nan%' THEN 'nan'::DOUBLE ELSE flight_duration END AS flight_duration, booking_complete
  FROM booking_attempts WHERE captured_at IS NOT NULL AND booking_complete IS NOT NULL),
w AS (SELECT week_start, count(*) AS n, avg(booking_complete) AS r FROM b GROUP BY 1),
pairs AS (SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS before, n AS n1, r AS r1, lag(n) OVER (ORDER BY week_start) AS n0, lag(r) OVER (ORDER BY week_start) AS r0 FROM w),
o AS (SELECT week_start, booking_origin, count(*) AS n, avg(booking_complete) AS r FROM b GROUP BY 1, 2),
origins AS (SELECT DISTINCT p.week_start, o.booking_origin FROM pairs p JOIN o ON o.week_start IN (p.week_start, p.before) WHERE p.before IS NOT NULL)
SELECT g.week_start, g.booking_origin, coalesce(a.n, 0) AS previous_bookings, coalesce(c.n, 0) AS bookings,
  (coalesce(c.n, 0) / p.n1 - coalesce(a.n, 0) / p.n0) * ((coalesce(a.r, c.r) + coalesce(c.r, a.r)) / 2 - (p.r0 + p.r1) / 2) AS mix_effect,
  (coalesce(c.r, a.r) - coalesce(a.r, c.r)) * (coalesce(c.n, 0) / p.n1 + coalesce(a.n, 0) / p.n0) / 2 AS rate_effect
FROM origins g JOIN pairs p USING (week_start)
LEFT JOIN o a ON a.week_start = p.before AND a.booking_origin IS NOT DISTINCT FROM g.booking_origin
LEFT JOIN o c ON c.week_start = p.week_start AND c.booking_origin IS NOT DISTINCT FROM g.booking_origin
