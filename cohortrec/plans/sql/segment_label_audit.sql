SELECT business_segment AS raw_segment, count(*) AS buyers,
       coalesce(business_segment IN ('Internal QA Accounts', 'Demo Van'), false) AS denied,
       lower(trim(__ALIAS(business_segment)__, __WS__)) AS canonical
FROM buyer_accounts GROUP BY business_segment
