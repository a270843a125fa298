-- Outage rows the outage load takes (no monitored items, no delta).
SELECT * FROM outages WHERE type = 'planned' OR u_affected_services <> ''
