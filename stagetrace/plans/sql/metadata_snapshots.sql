WITH listed AS (
    SELECT metadata_location, (doc ->> 'current-snapshot-id')::BIGINT AS current_id,
           unnest(json_extract(doc, '$.snapshots[*]')) AS snapshot
    FROM metadata_documents
)
SELECT metadata_location,
       (snapshot ->> 'snapshot-id')::BIGINT AS snapshot_id,
       snapshot_id = current_id AS is_current,
       (snapshot ->> 'parent-snapshot-id')::BIGINT AS parent_id,
       epoch_ms((snapshot ->> 'timestamp-ms')::BIGINT) AS committed_at,
       snapshot ->> 'manifest-list' AS manifest_list,
       snapshot ->> '/summary/operation' AS operation,
       snapshot ->> '/summary/flink.job-id' AS job_id,
       list_transform(
           json_extract_string(snapshot, [
               '/summary/added-records', '/summary/total-records', '/summary/total-data-files',
               '/summary/total-delete-files', '/summary/flink.max-committed-checkpoint-id'
           ]),
           lambda text: CASE WHEN regexp_full_match(text, '[-+]?\d+') THEN TRY_CAST(text AS BIGINT) END
       ) AS numbers,
       numbers[1] AS added_records, numbers[2] AS total_records, numbers[3] AS total_data_files,
       numbers[4] AS total_delete_files, numbers[5] AS checkpoint_id
FROM listed
