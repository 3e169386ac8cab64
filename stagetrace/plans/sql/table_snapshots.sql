SELECT catalog_name, table_namespace, table_name,
       snapshot_id, parent_id, committed_at, operation, manifest_list, added_records, total_records
FROM catalog_entries
JOIN metadata_snapshots USING (metadata_location)
WHERE starts_with(metadata_location, 's3://')
