WITH bronze AS (SELECT * FROM order_events),
-- include: operators/refined_events,
loaded AS (SELECT *, CAST(timezone('UTC', ingest_ts) AS DATE) AS load_date FROM valid),
-- Each order's current event among all rows loaded until the end of a day.
day_ends AS (
    SELECT order_id, posting_date, cents,
           CASE WHEN status NOT IN ('cancelled', 'returned') AND isfinite(cents) THEN currency END AS account
    FROM (SELECT DISTINCT order_id, load_date AS posting_date FROM loaded) JOIN loaded USING (order_id)
    WHERE load_date <= posting_date
    QUALIFY row_number() OVER (PARTITION BY order_id, posting_date ORDER BY event_time DESC, status,
        -- include: operators/copy_precedence
    ) = 1
),
steps AS (
    SELECT *, lag(account) OVER life AS old_account, lag(cents) OVER life AS old_cents
    FROM day_ends
    WINDOW life AS (PARTITION BY order_id ORDER BY posting_date)
),
postings AS (
    SELECT posting_date, account, 'booked' AS kind, cents FROM steps
    WHERE account IS NOT NULL AND account IS DISTINCT FROM old_account
    UNION ALL
    SELECT posting_date, account, 'adjusted', cents - old_cents FROM steps
    WHERE account = old_account AND cents <> old_cents
    UNION ALL
    SELECT posting_date, old_account, 'reversed', -old_cents FROM steps
    WHERE old_account IS NOT NULL AND account IS DISTINCT FROM old_account
)
SELECT posting_date, account AS currency,
       count(*) FILTER (kind = 'booked') AS booked_orders,
       count(*) FILTER (kind = 'adjusted') AS adjusted_orders,
       count(*) FILTER (kind = 'reversed') AS reversed_orders,
       coalesce(sum(cents) FILTER (kind = 'booked'), 0) / 100 AS booked_amount,
       coalesce(sum(cents) FILTER (kind = 'adjusted'), 0) / 100 AS adjusted_amount,
       coalesce(sum(cents) FILTER (kind = 'reversed'), 0) / 100 AS reversed_amount,
       sum(cents) / 100 AS net_amount,
       sum(sum(cents)) OVER (PARTITION BY account ORDER BY posting_date) / 100 AS balance
FROM postings
GROUP BY posting_date, account
