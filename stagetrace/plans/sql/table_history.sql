WITH RECURSIVE links AS MATERIALIZED (
    SELECT metadata_location, snapshot_id, parent_id, is_current FROM metadata_snapshots
), ancestors AS (
    SELECT metadata_location, snapshot_id, parent_id FROM links WHERE is_current
    UNION
    SELECT l.metadata_location, l.snapshot_id, l.parent_id
    FROM ancestors a
    JOIN links l ON l.metadata_location = a.metadata_location AND l.snapshot_id = a.parent_id
), logged AS (
    SELECT metadata_location, unnest(steps) AS step, generate_subscripts(steps, 1)::INT AS log_no
    FROM (SELECT metadata_location, json_extract(doc, '$."snapshot-log"[*]') AS steps FROM metadata_documents)
), typed AS (
    SELECT metadata_location, log_no, epoch_ms((step ->> 'timestamp-ms')::BIGINT) AS made_current_at,
           (step ->> 'snapshot-id')::BIGINT AS snapshot_id
    FROM logged
)
SELECT catalog_name, table_namespace, table_name, log_no, made_current_at, typed.snapshot_id, links.parent_id,
       ancestors.snapshot_id IS NOT NULL AS is_current_ancestor
FROM catalog_entries
JOIN typed USING (metadata_location)
LEFT JOIN links USING (metadata_location, snapshot_id)
LEFT JOIN ancestors USING (metadata_location, snapshot_id)
WHERE starts_with(metadata_location, 's3://')
