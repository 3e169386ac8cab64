SELECT e.catalog_name, e.table_namespace, e.table_name, e.iceberg_type AS entry_type,
       e.metadata_location, e.previous_metadata_location,
       CASE WHEN r.readable THEN 'ok' WHEN NOT r.readable THEN 'unreadable' ELSE 'missing' END AS metadata_state,
       r.* EXCLUDE (metadata_location, readable),
       (SELECT count(*) FROM located_objects o
        WHERE o.table_namespace = e.table_namespace AND o.table_name = e.table_name) AS object_count
FROM catalog_entries e
LEFT JOIN snapshot_report r ON r.metadata_location = e.metadata_location AND starts_with(r.metadata_location, 's3://')
