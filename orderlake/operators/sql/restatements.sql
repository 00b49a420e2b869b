-- From the daily sales earlier and later: the groups that differ.
paired AS (
    SELECT event_date, country, category, channel,
           coalesce(max(orders) FILTER (NOT is_later), 0) AS orders_before,
           coalesce(max(orders) FILTER (is_later), 0) AS orders_after,
           coalesce(max(revenue) FILTER (NOT is_later), 0) AS revenue_before,
           coalesce(max(revenue) FILTER (is_later), 0) AS revenue_after
    FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
    GROUP BY ALL
)
SELECT event_date, country, category, channel,
       CASE WHEN orders_before = 0 THEN 'insert' WHEN orders_after = 0 THEN 'delete' ELSE 'update' END AS change_type,
       orders_before, orders_after, revenue_before, revenue_after
FROM paired
WHERE orders_before <> orders_after OR revenue_before <> revenue_after
