SELECT id, commonname, lat, lon, len(additionalproperties)::INTEGER AS properties
FROM bike_records
WHERE origin = 'polls'
