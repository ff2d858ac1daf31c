SELECT user_id, business_segment, last_order_time FROM buyer_accounts
WHERE last_order_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND last_order_time < TIMESTAMPTZ '2024-01-01 00:00:00+00'
