SELECT count(*) AS incidents, count(*) FILTER (WHERE severity = 'HIGH') AS high_severity, CAST(coalesce(sum(estimated_lost_bookings), 0) AS DOUBLE) AS total_lost_bookings FROM incident_log
