WITH rates AS (
    -- include: reports/implied_exchange_rates
),
bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
totals AS (
    SELECT event_date, country, currency, count(*) AS orders,
           count(*) FILTER (rate IS NULL OR NOT isfinite(cents)) AS unconverted,
           round(sum(cents) FILTER (isfinite(cents)) / any_value(rate)) AS converted_cents
    FROM live LEFT JOIN rates USING (currency)
    GROUP BY ALL
)
SELECT event_date, country, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(unconverted) AS BIGINT) AS unconverted_orders, coalesce(sum(converted_cents), 0) / 100 AS revenue
FROM totals
GROUP BY ALL
