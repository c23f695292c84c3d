WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
pairs AS (SELECT route, booking_origin, count(*) AS n, coalesce(sum(booking_complete), 0) AS k FROM b
          WHERE route IS NOT NULL AND booking_origin IS NOT NULL GROUP BY 1, 2),
base AS (SELECT booking_origin, avg(booking_complete) AS baseline_rate FROM b WHERE booking_origin IS NOT NULL GROUP BY 1),
t AS (SELECT pairs.*, base.baseline_rate FROM pairs JOIN base USING (booking_origin)),
p AS (SELECT *, CASE WHEN n IS NULL OR n <= 0 OR baseline_rate IS NULL OR k IS NULL THEN NULL WHEN baseline_rate <= 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END WHEN baseline_rate >= 1 THEN CASE WHEN k = n THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(n + 1) - lgamma(g.i + 1) - lgamma(n - g.i + 1) + g.i * ln(baseline_rate) + (n - g.i) * ln(1 - baseline_rate)) AS lp FROM generate_series(0, CAST(n AS BIGINT)) g(i)) s WHERE lp <= (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(baseline_rate) + (n - k) * ln(1 - baseline_rate)) + ln(1 + 1e-7))) END AS p_value FROM t)
SELECT route, booking_origin, n, k, baseline_rate, p_value, coalesce(p_value < 0.05, false) AS is_significant FROM p
