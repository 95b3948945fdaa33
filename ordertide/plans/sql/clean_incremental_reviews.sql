-- The incremental loader's cleanup of reviews: empty rows dropped, empty
-- text nulled, exact repeats dropped, order key normalized, dates parsed,
-- then every text column stripped and cut to 255 characters.
WITH kept AS (
    SELECT DISTINCT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
           nullif(review_comment_title, '') AS review_comment_title,
           nullif(review_comment_message, '') AS review_comment_message,
           nullif(review_creation_date, '') AS review_creation_date,
           nullif(review_answer_timestamp, '') AS review_answer_timestamp
    FROM raw_order_reviews
    WHERE NOT (review_id IS NULL AND order_id IS NULL AND review_score IS NULL AND review_comment_title IS NULL
               AND review_comment_message IS NULL AND review_creation_date IS NULL AND review_answer_timestamp IS NULL)
), typed AS (
    SELECT review_id, upper(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS order_id,
           review_score, review_comment_title, review_comment_message,
           regexp_replace(review_creation_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS c,
           regexp_replace(review_answer_timestamp, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS a
    FROM kept
)
SELECT substring(regexp_replace(review_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_id,
       substring(order_id, 1, 255) AS order_id, review_score,
       substring(regexp_replace(review_comment_title, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_comment_title,
       substring(regexp_replace(review_comment_message, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_comment_message,
       CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(c, 'T', ' ') AS TIMESTAMP) END AS review_creation_date,
       CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(a, 'T', ' ') AS TIMESTAMP) END AS review_answer_timestamp
FROM typed
