WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
products AS (
    SELECT currency, product_id, count(*) AS orders, sum(cents) AS cents FROM live WHERE isfinite(cents) GROUP BY ALL
),
ranked AS (
    SELECT *, sum(cents) OVER (PARTITION BY currency) AS all_cents,
           all_cents - sum(cents) OVER (PARTITION BY currency ORDER BY cents) AS cents_of_better_sellers
    FROM products
)
SELECT currency, product_id, orders, cents / 100 AS revenue, cents / nullif(all_cents, 0) AS revenue_share,
       CASE WHEN all_cents = 0 THEN 'C'
            WHEN 100 * cents_of_better_sellers <= 80 * all_cents THEN 'A'
            WHEN 100 * cents_of_better_sellers <= 95 * all_cents THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
