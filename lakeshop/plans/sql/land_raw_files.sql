-- land_raw_files: DuckDB statement body over the silver and gold expressions.
, file_lines AS (
    SELECT 'clients' AS kind, source_file, count(*) AS n_rows, count(DISTINCT source_line) AS n_lines
    FROM raw_clients GROUP BY source_file
    UNION ALL
    SELECT 'achats', source_file, count(*), count(DISTINCT source_line) FROM raw_achats GROUP BY source_file
)
SELECT f.file_name, f.kind, f.landed_at,
       coalesce(l.n_lines, 0)::BIGINT AS lines_landed,
       (coalesce(l.n_rows, 0) - coalesce(l.n_lines, 0))::BIGINT AS duplicate_loads,
       f.declared_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN f.declared_rows = coalesce(l.n_lines, 0) END AS count_matches,
       coalesce(l.n_lines, 0) = 0 AS missing
FROM landed_files f LEFT JOIN file_lines l ON l.source_file = f.file_name AND l.kind = f.kind
