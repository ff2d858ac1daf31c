SELECT user_id, __ALIAS(business_segment)__ AS business_segment FROM buyer_accounts
