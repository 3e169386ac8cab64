SELECT catalog_name, table_namespace, table_name, kind, object_path, size_bytes, modified_at
FROM catalog_entries
JOIN located_objects USING (table_namespace, table_name)
