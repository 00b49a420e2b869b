WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
priced AS (SELECT * FROM live WHERE isfinite(unit_price)),
peers AS (
    SELECT product_id, currency, count(*) AS peer_orders,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY ALL
)
SELECT order_id, product_id, currency, unit_price, median_price, peer_orders,
       CASE WHEN unit_price > 10 * median_price THEN 'high' WHEN 10 * unit_price < median_price THEN 'low' END
           AS direction,
       gross_amount
FROM priced JOIN peers USING (product_id, currency)
WHERE peer_orders >= 5 AND direction IS NOT NULL
