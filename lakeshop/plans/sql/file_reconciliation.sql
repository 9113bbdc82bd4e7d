-- file_reconciliation: DuckDB statement body over the silver and gold expressions.
, file_lines AS (
    SELECT 'clients' AS kind, source_file, count(*) AS n_rows, count(DISTINCT source_line) AS n_lines
    FROM raw_clients GROUP BY source_file
    UNION ALL
    SELECT 'achats', source_file, count(*), count(DISTINCT source_line) FROM raw_achats GROUP BY source_file
)
SELECT f.file_name, f.kind, f.declared_rows, coalesce(l.n_lines, 0)::BIGINT AS lines_landed,
       (coalesce(l.n_lines, 0) - f.declared_rows)::BIGINT AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'unverified'
            WHEN coalesce(l.n_lines, 0) = f.declared_rows THEN 'ok'
            WHEN coalesce(l.n_lines, 0) < f.declared_rows THEN 'short' ELSE 'long' END AS status,
       coalesce(l.n_lines, 0) = 0 AS empty
FROM landed_files f LEFT JOIN file_lines l ON l.source_file = f.file_name AND l.kind = f.kind
