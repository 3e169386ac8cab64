SELECT v AS version, nullif(v - 1, 0) AS parent_version,
       (SELECT count(*) FROM summary_versions WHERE version = v) AS total_rows,
       (SELECT count(*) FROM summary_change_feed WHERE version = v AND change_type = 'insert') AS added_rows,
       (SELECT count(*) FROM summary_change_feed WHERE version = v AND change_type = 'update_after') AS updated_rows,
       v = 4 AS is_current
FROM (VALUES (1), (2), (3), (4)) AS commits (v)
