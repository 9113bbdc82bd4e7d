-- file_quality_scorecard: DuckDB statement body over the silver and gold expressions.
, per_file AS (
    SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
           count(*) FILTER (WHERE reason = 'duplicate') AS dup, count(*) FILTER (WHERE reason = 'amount') AS amt,
           count(*) FILTER (WHERE reason = 'orphan') AS orph,
           count(*) FILTER (WHERE reason IS NULL AND date_achat IS NULL) AS bad_times
    FROM classified_lines GROUP BY source_file
)
SELECT f.file_name, coalesce(lines, 0)::BIGINT AS lines, coalesce(kept, 0)::BIGINT AS kept,
       coalesce(dup, 0)::BIGINT AS duplicates, coalesce(amt, 0)::BIGINT AS bad_amounts,
       coalesce(orph, 0)::BIGINT AS orphans, coalesce(bad_times, 0)::BIGINT AS bad_times,
       CASE WHEN coalesce(lines, 0) > 0 THEN round_even((kept)::DOUBLE / (lines)::DOUBLE * 100 * 100, 0) / 100 END AS kept_pct
FROM landed_files f LEFT JOIN per_file p ON p.source_file = f.file_name
WHERE f.kind = 'achats'
