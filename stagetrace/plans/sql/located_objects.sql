SELECT *,
       regexp_extract(object_path, '^s3://warehouse/([^/]+)/([^/]+)/(?:(data|metadata)/)?', ['n', 't', 'k']) AS parts,
       nullif(parts['n'], '') AS table_namespace,
       nullif(parts['t'], '') AS table_name,
       coalesce(nullif(parts['k'], ''), 'other') AS kind
FROM warehouse_objects
