-- gold_reconciliation: DuckDB statement body over the silver and gold expressions.
, purchases AS (
    SELECT p.montant::DECIMAL(38, 6) AS montant, p.produit, p.date_achat, c.pays
    FROM silver_purchases p JOIN silver_clients c USING (id_client)
), held AS (
    SELECT 'client_summary' AS table_name, sum(nb_achats) AS n, sum(montant_total::DECIMAL(38, 6)) AS total FROM client_summary
    UNION ALL SELECT 'product_analytics', sum(nb_ventes), sum(revenu_total::DECIMAL(38, 6)) FROM product_analytics
    UNION ALL SELECT 'monthly_sales', sum(nb_ventes), sum(revenu_total::DECIMAL(38, 6)) FROM monthly_sales
    UNION ALL SELECT 'country_analytics', sum(nb_achats), sum(revenu_total::DECIMAL(38, 6)) FROM country_analytics
), excluded AS (
    SELECT table_name, count(montant) AS n, coalesce(sum(montant), 0) AS total
    FROM held LEFT JOIN purchases ON (table_name = 'product_analytics' AND produit IS NULL)
        OR (table_name = 'monthly_sales' AND date_achat IS NULL) OR (table_name = 'country_analytics' AND pays IS NULL)
    GROUP BY table_name
), silver AS (SELECT count(*) AS n, coalesce(sum(montant), 0) AS total FROM purchases)
SELECT table_name, s.n, round_even(s.total::DOUBLE * 100, 0) / 100, coalesce(h.n, 0)::BIGINT,
       round_even(coalesce(h.total, 0)::DOUBLE * 100, 0) / 100, e.n, round_even(e.total::DOUBLE * 100, 0) / 100,
       (s.n - coalesce(h.n, 0) - e.n)::BIGINT, round_even((s.total - coalesce(h.total, 0) - e.total)::DOUBLE * 100, 0) / 100
FROM held h JOIN excluded e USING (table_name), silver s
