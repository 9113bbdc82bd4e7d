-- raw_value_profile: DuckDB statement body over the silver and gold expressions.
SELECT 'raw_clients' AS table_name, 'nom' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE nom IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE nom IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT nom IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(nom, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> nom))::BIGINT AS padded,
       (0)::BIGINT AS unparseable,
       max(length(nom))::INTEGER AS max_length
FROM client_lines
UNION ALL
SELECT 'raw_clients' AS table_name, 'email' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE email IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(email, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> email))::BIGINT AS padded,
       (0)::BIGINT AS unparseable,
       max(length(email))::INTEGER AS max_length
FROM client_lines
UNION ALL
SELECT 'raw_clients' AS table_name, 'date_inscription' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE date_inscription IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE date_inscription IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT date_inscription IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(date_inscription, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> date_inscription))::BIGINT AS padded,
       (count(*) FILTER (WHERE (date_inscription IS NOT NULL AND NOT date_inscription IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (NOT date_inscription IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(date_inscription, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> date_inscription)) AND parsed_date_inscription IS NULL))::BIGINT AS unparseable,
       max(length(date_inscription))::INTEGER AS max_length
FROM client_lines
UNION ALL
SELECT 'raw_clients' AS table_name, 'pays' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE pays IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE pays IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT pays IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(pays, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> pays))::BIGINT AS padded,
       (0)::BIGINT AS unparseable,
       max(length(pays))::INTEGER AS max_length
FROM client_lines
UNION ALL
SELECT 'raw_achats' AS table_name, 'date_achat' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE date_achat IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE date_achat IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT date_achat IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(date_achat, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> date_achat))::BIGINT AS padded,
       (count(*) FILTER (WHERE (date_achat IS NOT NULL AND NOT date_achat IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (NOT date_achat IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(date_achat, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> date_achat)) AND parsed_date IS NULL))::BIGINT AS unparseable,
       max(length(date_achat))::INTEGER AS max_length
FROM (SELECT raw_date_achat AS date_achat, raw_montant AS montant, raw_produit AS produit, date_achat AS parsed_date, montant AS parsed_amount FROM purchase_lines)
UNION ALL
SELECT 'raw_achats' AS table_name, 'montant' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE montant IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE montant IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT montant IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(montant, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> montant))::BIGINT AS padded,
       (count(*) FILTER (WHERE (montant IS NOT NULL AND NOT montant IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (NOT montant IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(montant, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> montant)) AND parsed_amount IS NULL))::BIGINT AS unparseable,
       max(length(montant))::INTEGER AS max_length
FROM (SELECT raw_date_achat AS date_achat, raw_montant AS montant, raw_produit AS produit, date_achat AS parsed_date, montant AS parsed_amount FROM purchase_lines)
UNION ALL
SELECT 'raw_achats' AS table_name, 'produit' AS column_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE produit IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE produit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))::BIGINT AS tokens,
       count(*) FILTER (WHERE (NOT produit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND trim(produit, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> produit))::BIGINT AS padded,
       (0)::BIGINT AS unparseable,
       max(length(produit))::INTEGER AS max_length
FROM (SELECT raw_date_achat AS date_achat, raw_montant AS montant, raw_produit AS produit, date_achat AS parsed_date, montant AS parsed_amount FROM purchase_lines)
