-- Customer-to-seller distance for every (order, seller) pair of an existing order.
WITH oc AS (SELECT order_id, min(customer_id) AS customer_id FROM stg_orders GROUP BY 1),
pairs AS (SELECT DISTINCT i.order_id, i.seller_id FROM int_order_items_enriched AS i),
cz AS (SELECT customer_id, min(customer_zip_code_prefix) AS z FROM stg_customers GROUP BY 1),
sz AS (SELECT seller_id, min(seller_zip_code_prefix) AS z FROM stg_sellers GROUP BY 1),
pt AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM stg_geolocation GROUP BY 1)
SELECT p.order_id, p.seller_id, oc.customer_id,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(sp.lat - cp.lat) / 2), 2)
           + cos(radians(cp.lat)) * cos(radians(sp.lat)) * pow(sin(radians(sp.lng - cp.lng) / 2), 2))) AS distance_km
FROM pairs AS p JOIN oc ON p.order_id = oc.order_id
LEFT JOIN cz ON oc.customer_id = cz.customer_id
LEFT JOIN sz ON p.seller_id = sz.seller_id
LEFT JOIN pt AS cp ON cz.z = cp.z
LEFT JOIN pt AS sp ON sz.z = sp.z
