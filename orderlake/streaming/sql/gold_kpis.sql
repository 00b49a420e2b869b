WITH bronze AS (SELECT * FROM stream_events),
-- include: operators/refined_events,
counted AS (SELECT * FROM silver),
-- include: operators/window_kpis
SELECT * FROM closed_kpis
