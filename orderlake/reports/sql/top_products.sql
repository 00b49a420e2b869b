WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
monthly AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM live),
products AS (
    SELECT month_start, category, product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders,
           sum(cents) / 100 AS revenue
    FROM monthly
    GROUP BY ALL
)
SELECT month_start, category,
       CAST(row_number() OVER (PARTITION BY month_start, category ORDER BY units DESC, product_id) AS INTEGER)
           AS sales_rank,
       product_id, units, orders, revenue, units / sum(units) OVER (PARTITION BY month_start, category) AS unit_share
FROM products
QUALIFY sales_rank <= 10
