-- Staged reviews: empty rows and exact repeats dropped, order key stripped
-- and upper-cased, empty text nulled, both dates parsed.
WITH kept AS (
    SELECT DISTINCT * FROM raw_order_reviews
    WHERE NOT (review_id IS NULL AND order_id IS NULL AND review_score IS NULL AND review_comment_title IS NULL
               AND review_comment_message IS NULL AND review_creation_date IS NULL AND review_answer_timestamp IS NULL)
), keyed AS (
    SELECT nullif(review_id, '') AS review_id,
           nullif(upper(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS order_id,
           review_score, nullif(review_comment_title, '') AS review_comment_title,
           nullif(review_comment_message, '') AS review_comment_message,
           regexp_replace(review_creation_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS c,
           regexp_replace(review_answer_timestamp, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS a
    FROM kept
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(c, 'T', ' ') AS TIMESTAMP) END AS review_creation_date,
       CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(a, 'T', ' ') AS TIMESTAMP) END AS review_answer_timestamp
FROM keyed
