WITH names AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'category', 'channel', 'status', 'currency', 'country'])
        AS column_name
),
raw_values AS (
    SELECT column_name, raw FROM order_events UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (order_id, customer_id, product_id, category, channel, status, currency, country)
    )
),
spellings AS (
    SELECT column_name, raw, true AS present, trim(raw, ' ') AS trimmed,
           CASE WHEN column_name IN ('status', 'channel') THEN lower(trimmed)
                WHEN column_name = 'category'
                THEN array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trimmed, ' ')], ' ')
                ELSE upper(trimmed) END AS clean
    FROM raw_values
)
SELECT column_name, count(present) AS row_count, count(present) - count(raw) AS null_count,
       count(*) FILTER (clean = '') AS blank_count, count(*) FILTER (clean <> raw) AS changed_count,
       count(DISTINCT raw) AS raw_distinct, count(DISTINCT clean) AS clean_distinct,
       CAST(max(length(raw)) AS INTEGER) AS max_length
FROM names LEFT JOIN spellings USING (column_name)
GROUP BY column_name
