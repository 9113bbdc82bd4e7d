-- registrations_by_month: DuckDB statement body over the silver and gold expressions.
SELECT strftime(date_inscription, '%Y-%m') AS annee_mois, pays, count(*)::BIGINT AS new_clients,
       count(*) FILTER (WHERE nb_achats > 0)::BIGINT AS buyers,
       round_even((count(*) FILTER (WHERE nb_achats > 0))::DOUBLE / (count(*))::DOUBLE * 100 * 100, 0) / 100 AS buyer_pct
FROM client_summary WHERE date_inscription IS NOT NULL GROUP BY 1, 2
