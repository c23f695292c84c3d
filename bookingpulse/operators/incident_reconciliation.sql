WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
pairs AS (SELECT route, booking_origin, count(*) AS n, coalesce(sum(booking_complete), 0) AS k
          FROM b WHERE route IN (SELECT route FROM incident_log) GROUP BY route, booking_origin),
dom AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn
        FROM pairs p WHERE booking_origin IS NOT NULL) WHERE rn = 1),
base AS (SELECT booking_origin, avg(booking_complete) AS q FROM b WHERE booking_origin IS NOT NULL GROUP BY 1),
cells AS (SELECT d.route, d.n, d.k, base.q FROM dom d LEFT JOIN base USING (booking_origin)),
cur AS (SELECT route, n AS current_total_bookings, round_even((n * q - k) * 10, 0) / 10 + 0.0 AS current_estimated_lost_bookings,
        CASE WHEN n IS NULL OR n <= 0 OR q IS NULL OR k IS NULL THEN NULL WHEN q <= 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END WHEN q >= 1 THEN CASE WHEN k = n THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(n + 1) - lgamma(g.i + 1) - lgamma(n - g.i + 1) + g.i * ln(q) + (n - g.i) * ln(1 - q)) AS lp FROM generate_series(0, CAST(n AS BIGINT)) g(i)) s WHERE lp <= (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(q) + (n - k) * ln(1 - q)) + ln(1 + 1e-7))) END AS current_p_value FROM cells),
j AS (SELECT l.id, l.route, l.status, l.estimated_lost_bookings AS logged_estimated_lost_bookings,
        cur.current_total_bookings, cur.current_estimated_lost_bookings, cur.current_p_value,
        coalesce(cur.current_p_value < 0.05 AND cur.current_estimated_lost_bookings > 0, false) AS still_significant_drop,
        coalesce(lower(trim(l.status)) NOT IN ('resolved', 'dismissed'), true) AS is_open
      FROM incident_log l LEFT JOIN cur USING (route))
SELECT id, route, status, logged_estimated_lost_bookings, current_total_bookings, current_estimated_lost_bookings,
  current_p_value, still_significant_drop, is_open AND NOT still_significant_drop AS closing_candidate FROM j
