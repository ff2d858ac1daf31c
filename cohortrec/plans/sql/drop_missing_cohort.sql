SELECT * FROM extract_interactions WHERE business_segment IS NOT NULL AND city_name IS NOT NULL
