SELECT * EXCLUDE (origin) FROM curated WHERE origin = 'flat_listings'
