SELECT file_id, file_path, first(file_id) OVER same AS original_id, first(file_path) OVER same AS original_path
FROM workbook_files
WINDOW same AS (PARTITION BY file_bytes ORDER BY file_id)
QUALIFY file_id > original_id
