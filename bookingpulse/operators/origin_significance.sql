WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
o AS (SELECT booking_origin, count(*) AS total_bookings, count(booking_complete) AS outcome_bookings,
  coalesce(sum(booking_complete), 0) AS completions FROM b WHERE booking_origin IS NOT NULL GROUP BY 1),
p AS (SELECT avg(booking_complete) AS platform_rate FROM b),
t AS (SELECT o.*, o.completions / nullif(o.outcome_bookings, 0) AS conversion_rate, p.platform_rate FROM o, p)
SELECT booking_origin, total_bookings, outcome_bookings, completions, conversion_rate, platform_rate,
  CASE WHEN outcome_bookings IS NULL OR outcome_bookings <= 0 OR platform_rate IS NULL OR completions IS NULL THEN NULL WHEN platform_rate <= 0 THEN CASE WHEN completions = 0 THEN 1.0 ELSE 0.0 END WHEN platform_rate >= 1 THEN CASE WHEN completions = outcome_bookings THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(outcome_bookings + 1) - lgamma(g.i + 1) - lgamma(outcome_bookings - g.i + 1) + g.i * ln(platform_rate) + (outcome_bookings - g.i) * ln(1 - platform_rate)) AS lp FROM generate_series(0, CAST(outcome_bookings AS BIGINT)) g(i)) s WHERE lp <= (lgamma(outcome_bookings + 1) - lgamma(completions + 1) - lgamma(outcome_bookings - completions + 1) + completions * ln(platform_rate) + (outcome_bookings - completions) * ln(1 - platform_rate)) + ln(1 + 1e-7))) END AS p_value,
  coalesce(CASE WHEN outcome_bookings IS NULL OR outcome_bookings <= 0 OR platform_rate IS NULL OR completions IS NULL THEN NULL WHEN platform_rate <= 0 THEN CASE WHEN completions = 0 THEN 1.0 ELSE 0.0 END WHEN platform_rate >= 1 THEN CASE WHEN completions = outcome_bookings THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(outcome_bookings + 1) - lgamma(g.i + 1) - lgamma(outcome_bookings - g.i + 1) + g.i * ln(platform_rate) + (outcome_bookings - g.i) * ln(1 - platform_rate)) AS lp FROM generate_series(0, CAST(outcome_bookings AS BIGINT)) g(i)) s WHERE lp <= (lgamma(outcome_bookings + 1) - lgamma(completions + 1) - lgamma(outcome_bookings - completions + 1) + completions * ln(platform_rate) + (outcome_bookings - completions) * ln(1 - platform_rate)) + ln(1 + 1e-7))) END < 0.05, false) AS is_significant
FROM t ORDER BY p_value NULLS LAST, booking_origin
