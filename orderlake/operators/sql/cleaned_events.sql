-- From bronze: every row cleaned and priced. Amounts are whole cents, so that their sums are exact.
cleaned AS (
    SELECT upper(trim(order_id, ' ')) AS order_id,
           upper(trim(customer_id, ' ')) AS customer_id,
           upper(trim(product_id, ' ')) AS product_id,
           product_name,
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(trim(category, ' '), ' ')], ' ')
               AS category,
           lower(trim(channel, ' ')) AS channel,
           lower(trim(status, ' ')) AS status,
           quantity,
           unit_price,
           upper(trim(currency, ' ')) AS currency,
           upper(trim(country, ' ')) AS country,
           event_time,
           ingest_batch,
           ingest_ts,
           CAST(timezone('UTC', event_time) AS DATE) AS event_date,
           source_file,
           coalesce(
               CAST(round(TRY_CAST(CAST(quantity * unit_price AS VARCHAR) AS DECIMAL(38, 20)), 2) * 100 AS DOUBLE),
               quantity * unit_price * 100
           ) AS cents,
           CASE WHEN isfinite(cents) THEN cents / 100 ELSE quantity * unit_price END AS gross_amount,
           coalesce(trim(order_id, ' '), '') = '' OR customer_id IS NULL OR product_id IS NULL OR event_time IS NULL
               AS dq_missing_keys,
           coalesce(quantity < 1, true) OR coalesce(unit_price < 0, true) AS dq_invalid_measures
    FROM bronze
)
