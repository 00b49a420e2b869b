WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM live)
    WHERE customer_id NOT IN ('CU-GUEST', '', 'CU-ERASED') AND product_id <> ''
),
pairs AS (
    SELECT one.product_id, other.product_id AS other_product_id, count(*) AS shared_buyers,
           count(*) / (max(one.buyers) + max(other.buyers) - count(*)) AS similarity
    FROM purchases AS one JOIN purchases AS other USING (customer_id)
    WHERE one.product_id <> other.product_id
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS INTEGER)
              AS similarity_rank
FROM pairs
WHERE shared_buyers >= 2
QUALIFY similarity_rank <= 10
