-- Every pair of products in one basket, by baskets as lists.
WITH baskets AS (
    SELECT order_id, list(DISTINCT product_id) AS products FROM stg_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
),
held AS (SELECT order_id, unnest(products) AS product, products FROM baskets),
alone AS (SELECT product, count(*) AS orders FROM held GROUP BY product),
pairs AS (SELECT product AS a, unnest(products) AS b FROM held),
met AS (SELECT a, b, count(*) AS together FROM pairs WHERE a < b GROUP BY a, b)
SELECT a AS product_a, b AS product_b, together AS orders_together, x.orders AS orders_a, y.orders AS orders_b,
       together / x.orders AS confidence_ab, together / y.orders AS confidence_ba,
       together * (SELECT count(*) FROM baskets) / (x.orders * y.orders) AS lift
FROM met JOIN alone AS x ON a = x.product JOIN alone AS y ON b = y.product
