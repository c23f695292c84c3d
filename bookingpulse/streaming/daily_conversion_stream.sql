WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY received_at) AS rn
  FROM booking_attempts) WHERE rn = 1 AND captured_at IS NOT NULL),
f AS (SELECT *, epoch_us(received_at) - epoch_us(captured_at) > CAST(172800000000 AS BIGINT) AS late FROM a)
SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS capture_date, sales_channel,
  count(*) FILTER (WHERE NOT late) AS attempts,
  coalesce(sum(booking_complete) FILTER (WHERE NOT late), 0) AS completions,
  sum(booking_complete) FILTER (WHERE NOT late) / nullif(count(booking_complete) FILTER (WHERE NOT late), 0) AS conversion_rate,
  count(*) FILTER (WHERE late) AS late_attempts
FROM f GROUP BY 1, 2
