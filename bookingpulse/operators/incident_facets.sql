SELECT DISTINCT 'severity' AS facet, severity AS value FROM incident_log UNION SELECT DISTINCT 'status', status FROM incident_log
