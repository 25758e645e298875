"""DuckDB SQL for the expected output of the transfer folder listing jobs."""

BINARY_FILE_SCAN = """
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name, octet_length(content) AS n_bytes,
           sha256(content) AS content_sha256
    FROM drop_files WHERE starts_with(file_path, 'attachments/')
"""

FILE_INVENTORY = """
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
           coalesce(string_split(ltrim(file_name, '.'), '.')[2:][-1], '') AS file_type,
           octet_length(content) AS file_size_bytes, file_size_bytes / 1073741824 AS file_size_gb,
           string_split(file_path, '/')[1] AS top_level_directory
    FROM drop_files WHERE contains(file_path, '/') AND NOT regexp_matches(file_path, 'cache|optimus|pgp')
"""

FOLDER_SIZE_STATS = """
    WITH sizes AS (
        SELECT array_to_string(steps[:depth], '/') AS folder, count(*) AS n_files,
               sum(octet_length(content))::BIGINT AS total_bytes
        FROM (SELECT content, string_split(file_path, '/') AS steps, unnest(range(1, len(steps))) AS depth
              FROM drop_files)
        GROUP BY ALL),
    cents AS (SELECT *, total_bytes * 100 // 1048576 AS whole, total_bytes * 100 % 1048576 AS rest FROM sizes)
    SELECT folder, n_files, total_bytes,
           ((whole + (rest > 524288 OR rest = 524288 AND whole % 2 = 1)::INT) * 0.01)::DECIMAL(18, 2)
               AS total_mb
    FROM cents
"""
