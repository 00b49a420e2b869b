WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
sold AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, currency, product_id,
           CAST(sum(quantity) AS BIGINT) AS units, sum(cents) AS cents
    FROM live
    WHERE isfinite(cents)
    GROUP BY ALL
),
carried AS (
    SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, currency, product_id,
           units AS old_units, cents AS old_cents
    FROM sold
),
paired AS (
    SELECT *, round((units - old_units) * old_cents / old_units) AS volume
    FROM sold FULL JOIN carried USING (month_start, currency, product_id)
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sold), INTERVAL 1 MONTH))
                AS DATE) AS month_start,
           currency
    FROM sold
    GROUP BY currency
)
SELECT month_start, currency,
       coalesce(sum(old_cents), 0) / 100 AS revenue_before,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents - old_cents - volume), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS gained_products,
       coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS lost_products,
       coalesce(sum(cents), 0) / 100 AS revenue
FROM calendar LEFT JOIN paired USING (month_start, currency)
GROUP BY ALL
