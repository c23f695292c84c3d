SELECT id, route, severity, status, estimated_lost_bookings FROM incident_log
