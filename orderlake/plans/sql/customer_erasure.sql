WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
requested AS (SELECT nullif(upper(trim(customer_id, ' ' || chr(9) || chr(160))), '') FROM erasure_requests),
named AS (
    SELECT 'bronze' AS table_name, customer_id, country, CAST(NULL AS DOUBLE) AS cents FROM bronze
    UNION ALL SELECT 'silver', customer_id, country, cents FROM silver
    UNION ALL SELECT 'customer_ltv', customer_id, country, cents FROM live
    UNION ALL SELECT 'quarantine', customer_id, country, NULL FROM (
        -- include: plans/quarantine_rejects
    )
),
masked AS (
    SELECT * REPLACE (
        CASE WHEN upper(trim(customer_id, ' ' || chr(9) || chr(160))) IN (FROM requested) THEN 'CU-ERASED'
             ELSE customer_id END AS customer_id
    )
    FROM named
)
SELECT table_name, customer_id,
       CASE WHEN table_name = 'customer_ltv' THEN count(DISTINCT [country]) ELSE count(*) END AS row_count,
       sum(cents) / 100 AS revenue
FROM masked
GROUP BY table_name, customer_id
