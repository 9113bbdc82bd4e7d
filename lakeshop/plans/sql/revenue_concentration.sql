-- revenue_concentration: DuckDB statement body over the silver and gold expressions.
, buyers AS (SELECT id_client, montant_total FROM client_summary WHERE nb_achats > 0),
ordered AS (SELECT *, row_number() OVER (ORDER BY montant_total DESC, id_client) AS pos FROM buyers),
total AS (SELECT count(*) AS n, sum((montant_total)::DECIMAL(38, 6)) AS revenue FROM buyers),
shares AS (SELECT * FROM (VALUES (1), (10), (50)) t(top_pct))
SELECT s.top_pct::INTEGER AS top_pct, ceil(t.n * s.top_pct / 100)::BIGINT AS clients,
       round_even(((SELECT sum((montant_total)::DECIMAL(38, 6)) FROM ordered o WHERE o.pos <= ceil(t.n * s.top_pct / 100)))::DOUBLE / (t.revenue)::DOUBLE * 100 * 100, 0) / 100
           AS revenue_share_pct
FROM shares s, total t
