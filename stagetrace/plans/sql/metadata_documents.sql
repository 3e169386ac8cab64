SELECT metadata_location,
       CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS doc
FROM metadata_files
