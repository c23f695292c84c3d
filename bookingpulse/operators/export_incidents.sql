SELECT id, detected_at, route, origin, issue_type, observed_rate, baseline_rate, p_value, estimated_lost_bookings, severity, status, notes FROM incident_log ORDER BY estimated_lost_bookings DESC NULLS LAST, id
