-- client_rank_in_country: DuckDB statement body over the silver and gold expressions.
, buyers AS (SELECT id_client, pays, montant_total FROM client_summary WHERE nb_achats > 0 AND pays IS NOT NULL)
SELECT id_client, pays, montant_total, (rank() OVER (PARTITION BY pays ORDER BY montant_total DESC))::INTEGER AS rank,
       round_even(((montant_total)::DECIMAL(38, 6))::DOUBLE / (sum((montant_total)::DECIMAL(38, 6)) OVER (PARTITION BY pays))::DOUBLE * 100 * 100, 0) / 100 AS share_pct
FROM buyers
