WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
reached AS (
    SELECT order_id, status AS milestone, min(event_time) AS reached_at
    FROM valid
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY ALL
),
waits AS (
    SELECT country, channel, milestone, (epoch_us(reached_at) - epoch_us(event_time)) / 1e6 AS wait
    FROM placements JOIN reached USING (order_id)
)
SELECT country, channel, milestone, count(*) AS orders,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(wait) AS max_seconds
FROM waits
WHERE wait >= 0
GROUP BY ALL
