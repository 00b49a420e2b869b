-- From bronze: judged rows, valid rows, silver events, current events, live orders and placements.
-- include: operators/cleaned_events,
judged AS (
    SELECT *,
           status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
               OR channel NOT IN ('web', 'mobile', 'store', 'marketplace')
               OR currency NOT IN ('USD', 'EUR', 'MXN') AS dq_invalid_enums,
           NOT (dq_missing_keys OR dq_invalid_measures OR dq_invalid_enums) AS is_valid,
           CASE WHEN dq_missing_keys THEN 'missing_keys'
                WHEN dq_invalid_measures THEN 'invalid_measures'
                WHEN dq_invalid_enums THEN 'invalid_enums' END AS dq_reason
    FROM cleaned
),
valid AS (SELECT * FROM judged WHERE is_valid),
best_copies AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time, status ORDER BY
        -- include: operators/copy_precedence
    ) = 1
),
silver AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, status) = 1 AS is_current
    FROM best_copies
),
current_events AS (SELECT * FROM silver WHERE is_current),
live AS (SELECT * FROM current_events WHERE status NOT IN ('cancelled', 'returned')),
placements AS (
    SELECT * FROM silver WHERE status = 'placed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time) = 1
)
