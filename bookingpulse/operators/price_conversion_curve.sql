WITH a AS (
  SELECT DISTINCT attempt_id, route, booking_complete, passenger_fare_cents AS fare
  FROM booking_attempts JOIN (SELECT DISTINCT * FROM fare_quotes) USING (attempt_id)
  WHERE route IS NOT NULL AND booking_complete IS NOT NULL AND passenger_fare_cents > 0),
r AS (SELECT route, count(*) AS n, sum(fare)::HUGEINT AS total, avg(booking_complete) AS rate FROM a GROUP BY route)
SELECT (10 * ((10 * fare * n) // total))::BIGINT AS fare_pct, count(*) AS attempts, sum(booking_complete)::BIGINT AS completions,
  avg(booking_complete) AS conversion_rate, avg(rate) AS expected_rate
FROM a JOIN r USING (route) GROUP BY 1 ORDER BY 1
