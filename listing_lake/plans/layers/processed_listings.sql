SELECT * EXCLUDE (origin) FROM processed WHERE origin = 'raw_lines'
