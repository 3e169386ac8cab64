SELECT d.metadata_location, doc IS NOT NULL AS readable,
       (doc ->> 'format-version')::INT AS format_version,
       CASE WHEN readable THEN coalesce(doc ->> '/properties/write.format.default', 'unknown') END AS file_format,
       (doc ->> 'current-snapshot-id')::BIGINT AS current_snapshot_id,
       CASE WHEN readable THEN coalesce(json_array_length(doc, '$.snapshots'), 0)::BIGINT END AS snapshot_count,
       total_records, total_data_files, total_delete_files, operation, checkpoint_id, job_id
FROM metadata_documents d
LEFT JOIN metadata_snapshots s ON s.metadata_location = d.metadata_location AND s.is_current
