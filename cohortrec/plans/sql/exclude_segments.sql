SELECT user_id, business_segment, last_order_time FROM buyer_accounts
WHERE business_segment IS NULL OR business_segment NOT IN ('Internal QA Accounts', 'Demo Van')
