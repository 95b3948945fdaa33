-- Raw reviews with every text column stripped and cut to 255 characters.
SELECT substring(regexp_replace(review_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_id,
       substring(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS order_id, review_score,
       substring(regexp_replace(review_comment_title, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_comment_title,
       substring(regexp_replace(review_comment_message, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_comment_message,
       substring(regexp_replace(review_creation_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_creation_date,
       substring(regexp_replace(review_answer_timestamp, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 1, 255) AS review_answer_timestamp
FROM raw_order_reviews
