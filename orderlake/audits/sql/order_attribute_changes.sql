WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
compared AS (
    SELECT live.cents,
           unnest(['customer_id', 'product_id', 'category', 'channel', 'currency', 'country', 'quantity', 'unit_price'])
               AS field_name,
           unnest([live.customer_id IS DISTINCT FROM placed.customer_id,
                   live.product_id IS DISTINCT FROM placed.product_id,
                   live.category IS DISTINCT FROM placed.category,
                   live.channel IS DISTINCT FROM placed.channel,
                   live.currency IS DISTINCT FROM placed.currency,
                   live.country IS DISTINCT FROM placed.country,
                   live.quantity IS DISTINCT FROM placed.quantity,
                   live.unit_price IS DISTINCT FROM placed.unit_price]) AS differs
    FROM live JOIN placements AS placed USING (order_id)
),
fields AS (
    SELECT unnest(['customer_id', 'product_id', 'category', 'channel', 'currency', 'country', 'quantity', 'unit_price'])
        AS field_name
)
SELECT field_name, count(differs) AS live_orders, count(*) FILTER (differs) AS changed_orders,
       coalesce(sum(cents) FILTER (differs AND isfinite(cents)), 0) / 100 AS changed_revenue
FROM fields LEFT JOIN compared USING (field_name)
GROUP BY field_name
