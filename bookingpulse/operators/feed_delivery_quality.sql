WITH a AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, attempt_id,
  count(*) AS copies, max(CASE WHEN epoch_us(received_at) - epoch_us(captured_at) > CAST(172800000000 AS BIGINT) THEN 1 ELSE 0 END) AS late
  FROM booking_attempts GROUP BY 1, 2)
SELECT received_date, sum(copies) AS deliveries, count(*) AS new_attempts, sum(copies) - count(*) AS redeliveries,
  sum(late) AS late_arrivals FROM a GROUP BY 1
