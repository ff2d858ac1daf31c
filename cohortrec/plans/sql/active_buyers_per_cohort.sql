SELECT a.business_segment, o.city_name, count(DISTINCT a.user_id) AS buyers, count(DISTINCT o.order_id) AS orders
FROM (SELECT user_id, lower(trim(__ALIAS(business_segment)__, __WS__)) AS business_segment FROM buyer_accounts
      WHERE last_order_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND last_order_time < TIMESTAMPTZ '2024-01-01 00:00:00+00'
        AND (business_segment IS NULL OR business_segment NOT IN ('Internal QA Accounts', 'Demo Van'))) a
JOIN (SELECT user_id, order_id, lower(trim(city_name, __WS__)) AS city_name FROM buyer_orders) o ON a.user_id = o.user_id
WHERE a.business_segment IS NOT NULL AND o.city_name IS NOT NULL
GROUP BY a.business_segment, o.city_name
