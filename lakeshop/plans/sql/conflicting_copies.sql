-- conflicting_copies: DuckDB statement body over the silver and gold expressions.
SELECT 'client' AS entity, id_client AS id,
       count(DISTINCT struct_pack(f := source_file, n := source_line))::BIGINT AS copies,
       count(DISTINCT struct_pack(a := nom, b := email, c := date_inscription, d := pays))::BIGINT AS variants,
       min(struct_pack(l := landed_at, f := source_file, n := source_line)).f AS kept_file,
       min(struct_pack(l := landed_at, f := source_file, n := source_line)).n AS kept_line
FROM raw_clients GROUP BY id_client
HAVING count(DISTINCT struct_pack(f := source_file, n := source_line)) >= 2
UNION ALL
SELECT 'achat', id_achat,
       count(DISTINCT struct_pack(f := source_file, n := source_line))::BIGINT,
       count(DISTINCT struct_pack(a := id_client, b := date_achat, c := montant, d := produit))::BIGINT,
       min(struct_pack(l := landed_at, f := source_file, n := source_line)).f,
       min(struct_pack(l := landed_at, f := source_file, n := source_line)).n
FROM raw_achats GROUP BY id_achat
HAVING count(DISTINCT struct_pack(f := source_file, n := source_line)) >= 2
