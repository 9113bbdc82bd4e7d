-- country_name_variants: DuckDB statement body over the silver and gold expressions.
SELECT pays AS raw_pays, array_to_string(list_transform(regexp_extract_all(trim(pays, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda t: upper(t[1]) || lower(t[2:])), '') AS cleaned, count(*)::BIGINT AS clients
FROM client_lines WHERE copy_rank = 1 AND pays IS NOT NULL AND pays NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY pays
