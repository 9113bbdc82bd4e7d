-- source_file_check: DuckDB statement body over the silver and gold expressions.
, file_lines AS (
    SELECT 'clients' AS kind, source_file, count(*) AS n_rows, count(DISTINCT source_line) AS n_lines
    FROM raw_clients GROUP BY source_file
    UNION ALL
    SELECT 'achats', source_file, count(*), count(DISTINCT source_line) FROM raw_achats GROUP BY source_file
), kinds AS (SELECT * FROM (VALUES ('clients'), ('achats')) t(kind))
SELECT k.kind,
       (SELECT count(*) FROM landed_files f WHERE f.kind = k.kind)::BIGINT AS files_listed,
       (SELECT count(*) FROM landed_files f JOIN file_lines l ON l.source_file = f.file_name AND l.kind = f.kind
        WHERE f.kind = k.kind)::BIGINT AS files_with_lines,
       coalesce((SELECT sum(n_rows) FROM file_lines l WHERE l.kind = k.kind), 0)::BIGINT AS raw_lines,
       coalesce((SELECT sum(n_rows) FROM file_lines l WHERE l.kind = k.kind), 0) > 0 AS present
FROM kinds k
