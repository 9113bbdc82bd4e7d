-- repeat_purchase_rate: DuckDB statement body over the silver and gold expressions.
SELECT pays, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE nb_achats >= 2)::BIGINT AS repeat_buyers,
       round_even((count(*) FILTER (WHERE nb_achats >= 2))::DOUBLE / (count(*))::DOUBLE * 100 * 100, 0) / 100 AS repeat_rate_pct,
       round_even(sum(nb_achats)::DOUBLE / count(*) * 100, 0) / 100 AS avg_purchases
FROM client_summary WHERE pays IS NOT NULL AND nb_achats > 0 GROUP BY pays
