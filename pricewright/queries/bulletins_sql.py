"""DuckDB reference SQL for bulletin backlog parity tests."""

NEW_FILES = """
SELECT file_name, modified_at, coalesce(octet_length(content), 0) AS size_bytes
FROM landing_files ANTI JOIN file_ledger USING (file_name)
WHERE file_name LIKE '%.xls' AND file_name NOT LIKE '%/%'"""
