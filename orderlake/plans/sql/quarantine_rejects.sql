SELECT *,
       CASE WHEN coalesce(trim(order_id, ' '), '') = ''
                 OR customer_id IS NULL OR product_id IS NULL OR event_time IS NULL THEN 'missing_keys'
            WHEN coalesce(quantity < 1, true) OR coalesce(unit_price < 0, true) THEN 'invalid_measures'
            WHEN lower(trim(status, ' ')) NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')
                 OR lower(trim(channel, ' ')) NOT IN ('web', 'mobile', 'store', 'marketplace')
                 OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'MXN') THEN 'invalid_enums'
            WHEN status IS NULL OR channel IS NULL OR currency IS NULL THEN 'null_enum' END AS reject_reason
FROM order_events
WHERE reject_reason IS NOT NULL
