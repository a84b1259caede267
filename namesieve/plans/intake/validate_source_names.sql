SELECT source, row_id, name AS raw_name,
       CASE WHEN name IS NULL THEN 'null_name' WHEN name = '' THEN 'empty_name'
            ELSE 'nothing_left' END AS reason
FROM source_rows
WHERE strain IS NULL
