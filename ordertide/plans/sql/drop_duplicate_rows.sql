-- Distinct raw geolocation rows.
SELECT DISTINCT * FROM raw_geolocation
