SELECT object_path, size_bytes, modified_at,
       CASE WHEN table_name IS NULL THEN 'outside_tables' ELSE 'unregistered_table' END AS cause
FROM located_objects
ANTI JOIN catalog_entries USING (table_namespace, table_name)
