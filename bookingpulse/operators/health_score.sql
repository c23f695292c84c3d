WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
pairs AS (SELECT route, booking_origin, count(*) AS n, coalesce(sum(booking_complete), 0) AS k
          FROM b WHERE route IS NOT NULL GROUP BY route, booking_origin),
totals AS (SELECT route, sum(n) AS total FROM pairs GROUP BY route),
dom AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY route ORDER BY n DESC, booking_origin) AS rn
        FROM pairs p WHERE booking_origin IS NOT NULL) WHERE rn = 1),
base AS (SELECT booking_origin, avg(booking_complete) AS q FROM b WHERE booking_origin IS NOT NULL GROUP BY 1),
cells AS (SELECT d.route, d.booking_origin AS origin, d.n, d.k, base.q FROM dom d
          JOIN totals t USING (route) LEFT JOIN base USING (booking_origin) WHERE t.total >= 50),
tested AS (SELECT *, CASE WHEN n IS NULL OR n <= 0 OR q IS NULL OR k IS NULL THEN NULL WHEN q <= 0 THEN CASE WHEN k = 0 THEN 1.0 ELSE 0.0 END WHEN q >= 1 THEN CASE WHEN k = n THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(n + 1) - lgamma(g.i + 1) - lgamma(n - g.i + 1) + g.i * ln(q) + (n - g.i) * ln(1 - q)) AS lp FROM generate_series(0, CAST(n AS BIGINT)) g(i)) s WHERE lp <= (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(q) + (n - k) * ln(1 - q)) + ln(1 + 1e-7))) END AS p FROM cells),
impact AS (SELECT route, origin, n AS total_bookings, k AS actual_completions,
    round_even(n * q * 10, 0) / 10 + 0.0 AS expected_completions,
    round_even((n * q - k) * 10, 0) / 10 + 0.0 AS estimated_lost_bookings,
    k / n AS observed_rate, q AS baseline_rate, coalesce(p < 0.05, false) AS is_significant, p AS p_value,
    CASE WHEN n * q - k <= 0 THEN 'NONE' WHEN (n * q - k) / n < 0.05 THEN 'LOW'
         WHEN (n * q - k) / n < 0.10 THEN 'MEDIUM' ELSE 'HIGH' END AS severity
  FROM tested),
o AS (SELECT avg(booking_complete) AS overall_rate FROM b),
g AS (SELECT avg(booking_complete) FILTER (WHERE sales_channel = 'Internet') - avg(booking_complete) FILTER (WHERE sales_channel = 'Mobile') AS channel_gap FROM b),
r AS (SELECT count(*) AS monitored_routes, count(*) FILTER (WHERE p_value < 0.05) AS flagged_routes,
  sum(CAST(round_even(estimated_lost_bookings * 10, 0) AS BIGINT)) / 10 AS net FROM impact),
parts AS (SELECT overall_rate, least(100, greatest(0, overall_rate / 0.15 * 100)) AS conversion_score,
  monitored_routes, flagged_routes,
  CASE WHEN monitored_routes > 0 THEN (1 - flagged_routes / monitored_routes) * 100 END AS anomaly_score,
  CASE WHEN monitored_routes > 0 THEN coalesce(net, 0) END AS net_lost_bookings,
  channel_gap FROM o, r, g),
s AS (SELECT *, least(100, greatest(0, (1 - net_lost_bookings / 200.0) * 100)) AS impact_score,
  least(100, greatest(0, (1 - channel_gap / 0.10) * 100)) AS channel_score FROM parts),
h AS (SELECT *, 0.40 * conversion_score + 0.25 * anomaly_score + 0.20 * impact_score + 0.15 * channel_score AS health_score FROM s)
SELECT overall_rate, conversion_score, monitored_routes, flagged_routes, anomaly_score, net_lost_bookings, impact_score,
  channel_gap, channel_score, health_score,
  CASE WHEN health_score IS NULL THEN NULL WHEN health_score >= 85 THEN 'HEALTHY' WHEN health_score >= 70 THEN 'MONITOR'
       WHEN health_score >= 50 THEN 'WARNING' ELSE 'CRITICAL' END AS status FROM h
