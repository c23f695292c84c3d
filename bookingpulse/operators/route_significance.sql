WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
routes AS (SELECT route, count(*) AS total_rows, count(booking_complete) AS total, coalesce(sum(booking_complete), 0) AS completed
           FROM b WHERE route IS NOT NULL GROUP BY route HAVING count(*) >= 50),
pairs AS (SELECT route, booking_origin, count(*) AS n FROM b WHERE route IS NOT NULL AND booking_origin IS NOT NULL GROUP BY 1, 2),
dom AS (SELECT route, booking_origin FROM (SELECT *, row_number() OVER (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn FROM pairs) WHERE rn = 1),
base AS (SELECT booking_origin, avg(booking_complete) AS baseline_rate FROM b WHERE booking_origin IS NOT NULL GROUP BY 1),
t AS (SELECT routes.route, dom.booking_origin, total, completed, base.baseline_rate FROM routes
      LEFT JOIN dom USING (route) LEFT JOIN base USING (booking_origin))
SELECT route, booking_origin, total, completed, baseline_rate, CASE WHEN total IS NULL OR total <= 0 OR baseline_rate IS NULL OR completed IS NULL THEN NULL WHEN baseline_rate <= 0 THEN CASE WHEN completed = 0 THEN 1.0 ELSE 0.0 END WHEN baseline_rate >= 1 THEN CASE WHEN completed = total THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(total + 1) - lgamma(g.i + 1) - lgamma(total - g.i + 1) + g.i * ln(baseline_rate) + (total - g.i) * ln(1 - baseline_rate)) AS lp FROM generate_series(0, CAST(total AS BIGINT)) g(i)) s WHERE lp <= (lgamma(total + 1) - lgamma(completed + 1) - lgamma(total - completed + 1) + completed * ln(baseline_rate) + (total - completed) * ln(1 - baseline_rate)) + ln(1 + 1e-7))) END AS p_value,
  coalesce(CASE WHEN total IS NULL OR total <= 0 OR baseline_rate IS NULL OR completed IS NULL THEN NULL WHEN baseline_rate <= 0 THEN CASE WHEN completed = 0 THEN 1.0 ELSE 0.0 END WHEN baseline_rate >= 1 THEN CASE WHEN completed = total THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(total + 1) - lgamma(g.i + 1) - lgamma(total - g.i + 1) + g.i * ln(baseline_rate) + (total - g.i) * ln(1 - baseline_rate)) AS lp FROM generate_series(0, CAST(total AS BIGINT)) g(i)) s WHERE lp <= (lgamma(total + 1) - lgamma(completed + 1) - lgamma(total - completed + 1) + completed * ln(baseline_rate) + (total - completed) * ln(1 - baseline_rate)) + ln(1 + 1e-7))) END < 0.05, false) AS is_significant_anomaly
FROM t ORDER BY p_value NULLS LAST, route
