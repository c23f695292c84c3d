WITH b AS (SELECT DISTINCT num_passengers, sales_channel, trip_type, purchase_lead, length_of_stay, flight_hour, flight_day, route, booking_origin, wants_extra_baggage, wants_preferred_seat, wants_in_flight_meals, flight_duration, booking_complete FROM booking_attempts),
c AS (SELECT avg(booking_complete) FILTER (WHERE sales_channel = 'Internet') AS internet_rate,
  avg(booking_complete) FILTER (WHERE sales_channel = 'Mobile') AS mobile_rate,
  count(*) FILTER (WHERE sales_channel = 'Mobile') AS mobile_bookings,
  coalesce(sum(booking_complete) FILTER (WHERE sales_channel = 'Mobile'), 0) AS mobile_completions FROM b),
p AS (SELECT *, CASE WHEN mobile_bookings > 0 THEN CASE WHEN mobile_bookings IS NULL OR mobile_bookings <= 0 OR internet_rate IS NULL OR mobile_completions IS NULL THEN NULL WHEN internet_rate <= 0 THEN CASE WHEN mobile_completions = 0 THEN 1.0 ELSE 0.0 END WHEN internet_rate >= 1 THEN CASE WHEN mobile_completions = mobile_bookings THEN 1.0 ELSE 0.0 END ELSE least(1.0, (SELECT coalesce(sum(exp(lp)), 0) FROM (SELECT (lgamma(mobile_bookings + 1) - lgamma(g.i + 1) - lgamma(mobile_bookings - g.i + 1) + g.i * ln(internet_rate) + (mobile_bookings - g.i) * ln(1 - internet_rate)) AS lp FROM generate_series(0, CAST(mobile_bookings AS BIGINT)) g(i)) s WHERE lp <= (lgamma(mobile_bookings + 1) - lgamma(mobile_completions + 1) - lgamma(mobile_bookings - mobile_completions + 1) + mobile_completions * ln(internet_rate) + (mobile_bookings - mobile_completions) * ln(1 - internet_rate)) + ln(1 + 1e-7))) END END AS p_value FROM c)
SELECT internet_rate, mobile_rate, mobile_bookings, mobile_completions, internet_rate - mobile_rate AS gap, p_value,
  p_value < 0.05 AS is_significant FROM p
