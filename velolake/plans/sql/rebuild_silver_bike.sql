SELECT * EXCLUDE (origin, count_text, stamp_text) FROM flat_stations WHERE origin = 'polls'
