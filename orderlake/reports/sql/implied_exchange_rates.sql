WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
prices AS (
    SELECT product_id, currency, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS price
    FROM live
    WHERE isfinite(unit_price) AND unit_price > 0
    GROUP BY ALL
),
ratios AS (
    SELECT own.currency, list_sort(list(own.price / base.price)) AS ratios, count(*) AS products
    FROM prices AS own JOIN prices AS base ON own.product_id = base.product_id AND base.currency = 'USD'
    GROUP BY ALL
)
SELECT currency, products, ratios[(products + 1) // 2] AS rate,
       ratios[(products + 3) // 4] AS low_rate, ratios[(3 * products + 3) // 4] AS high_rate
FROM ratios
