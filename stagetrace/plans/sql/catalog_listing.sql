SELECT row_number() OVER (ORDER BY table_namespace, table_name, catalog_name) AS row_no,
       catalog_name, table_namespace, table_name, iceberg_type AS entry_type,
       metadata_location, previous_metadata_location
FROM catalog_entries
