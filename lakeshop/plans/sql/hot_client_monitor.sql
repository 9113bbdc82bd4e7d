-- hot_client_monitor: DuckDB statement body over the silver and gold expressions.
, hot AS (SELECT (SELECT id_client FROM raw_achats WHERE id_client IS NOT NULL GROUP BY id_client ORDER BY count(*) DESC, id_client LIMIT 1) AS hot_client)
SELECT source_file, (SELECT hot_client FROM hot) AS hot_client, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE id_client = (SELECT hot_client FROM hot))::BIGINT AS hot_lines,
       count(*) FILTER (WHERE id_client = (SELECT hot_client FROM hot)) / count(*) AS hot_share
FROM raw_achats GROUP BY source_file
