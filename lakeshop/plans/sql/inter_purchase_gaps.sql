-- inter_purchase_gaps: DuckDB statement body over the silver and gold expressions.
, ordered AS (
    SELECT id_client, date_achat, lag(date_achat) OVER (PARTITION BY id_client ORDER BY date_achat) AS prev
    FROM silver_purchases WHERE date_achat IS NOT NULL
), gaps AS (
    SELECT id_client, date_diff('microsecond', prev, date_achat) / 3600e6 AS gap FROM ordered WHERE prev IS NOT NULL
), spans AS (
    SELECT id_client, count(*) AS n, min(date_achat) AS first_at, max(date_achat) AS last_at
    FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY id_client HAVING count(*) >= 2
)
SELECT s.id_client, (s.n - 1)::BIGINT AS gaps,
       date_diff('microsecond', s.first_at, s.last_at) / 3600e6 / (s.n - 1) AS mean_gap_hours,
       min(g.gap) AS min_gap_hours, max(g.gap) AS max_gap_hours
FROM spans s JOIN gaps g USING (id_client)
GROUP BY s.id_client, s.n, s.first_at, s.last_at
