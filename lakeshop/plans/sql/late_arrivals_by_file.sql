-- late_arrivals_by_file: DuckDB statement body over the silver and gold expressions.
, distinct_lines AS (SELECT DISTINCT source_file, source_line, date_achat AS t FROM purchase_lines)
SELECT f.file_name, f.landed_at,
       count(l.t)::BIGINT AS parsed_lines,
       count(*) FILTER (WHERE l.t < f.landed_at - INTERVAL 48 HOUR)::BIGINT AS late_lines,
       count(*) FILTER (WHERE l.t > f.landed_at)::BIGINT AS future_lines,
       max(date_diff('microsecond', l.t, f.landed_at) / 3600e6) AS max_lateness_hours
FROM landed_files f LEFT JOIN distinct_lines l ON l.source_file = f.file_name
WHERE f.kind = 'achats'
GROUP BY f.file_name, f.landed_at
