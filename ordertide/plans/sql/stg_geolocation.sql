-- Staged geolocation: empty rows and exact repeats dropped, empty text nulled.
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       nullif(geolocation_city, '') AS geolocation_city, nullif(geolocation_state, '') AS geolocation_state
FROM (SELECT DISTINCT * FROM raw_geolocation
      WHERE NOT (geolocation_zip_code_prefix IS NULL AND geolocation_lat IS NULL AND geolocation_lng IS NULL
                 AND geolocation_city IS NULL AND geolocation_state IS NULL)) AS kept
