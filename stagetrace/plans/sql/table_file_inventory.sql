SELECT table_namespace, table_name, kind, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_objects, max(modified_at) AS last_modified
FROM located_objects
GROUP BY ALL
