-- Outage rows whose embedded export JSON is unusable, with the reason.
SELECT number, reason, u_custom_export_fields FROM (
    SELECT number, CASE WHEN NOT COALESCE(json_valid(u_custom_export_fields), false) THEN 'malformed' WHEN json_type(u_custom_export_fields) = 'NULL' THEN 'empty' WHEN json_type(u_custom_export_fields) <> 'OBJECT' THEN 'not_object' WHEN len(json_keys(u_custom_export_fields)) = 0 THEN 'empty' WHEN NOT (list_contains(json_keys(u_custom_export_fields), 'task_number.cmdb_ci') AND list_contains(json_keys(u_custom_export_fields), 'task_number.short_description') AND list_contains(json_keys(u_custom_export_fields), 'task_number.ref_incident.u_workstation')) THEN 'missing_key' END AS reason, u_custom_export_fields FROM outages) WHERE reason IS NOT NULL
