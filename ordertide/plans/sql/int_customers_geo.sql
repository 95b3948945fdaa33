-- Distinct customers with the mean coordinates of their zip prefix.
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       g.lat, g.lng
FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
      FROM stg_customers) AS c
LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
           FROM stg_geolocation GROUP BY 1) AS g
       ON c.customer_zip_code_prefix = g.zip
