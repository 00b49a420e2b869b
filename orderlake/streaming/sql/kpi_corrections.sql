WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
counted AS (SELECT * FROM silver),
-- include: operators/window_kpis,
published AS (
    -- include: streaming/kpis_late_windows
)
SELECT whole.window_start, whole.country, whole.channel,
       CASE WHEN published.orders IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       coalesce(published.orders, 0) AS orders_before, whole.orders AS orders_after,
       coalesce(published.revenue, 0) AS revenue_before, whole.revenue AS revenue_after
FROM closed_kpis AS whole
LEFT JOIN published
  ON published.window_start = whole.window_start AND published.channel = whole.channel
 AND published.country IS NOT DISTINCT FROM whole.country
WHERE orders_before <> orders_after
