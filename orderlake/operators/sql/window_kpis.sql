-- From counted: the KPIs of all five-minute windows, and of those that the newest event has closed.
kpis AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
           country, channel, count(*) AS orders, sum(cents) / 100 AS revenue
    FROM counted
    GROUP BY ALL
),
closed_kpis AS (SELECT * FROM kpis WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM counted))
