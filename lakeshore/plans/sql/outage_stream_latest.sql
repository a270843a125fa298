-- Latest record per outage number (the stream's final table).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY sys_updated_on DESC NULLS LAST, "begin" ASC NULLS LAST,
                                 "end" ASC NULLS LAST, u_custom_export_fields ASC NULLS LAST) AS rn FROM outages) WHERE rn = 1
