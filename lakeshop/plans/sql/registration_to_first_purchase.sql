-- registration_to_first_purchase: DuckDB statement body over the silver and gold expressions.
, lags AS (
    SELECT strftime(date_inscription, '%Y-%m') AS cohort, floor(date_diff('microsecond', date_inscription, premier_achat) / 86400e6)::BIGINT AS lag
    FROM client_summary WHERE date_inscription IS NOT NULL AND premier_achat IS NOT NULL
)
SELECT cohort, count(*)::BIGINT AS clients, median(lag)::DOUBLE AS median_lag_days,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative_lag_clients,
       count(*) FILTER (WHERE lag = 0)::BIGINT AS same_day_clients
FROM lags GROUP BY cohort
