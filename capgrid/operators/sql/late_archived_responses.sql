-- Responses archived more than a day after their fetch.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses)
SELECT response_id, source, target, post_date, fetched_at, archived_at,
       floor(epoch_us(archived_at - fetched_at) / 1000000)::BIGINT AS lag_seconds
FROM r WHERE epoch_us(archived_at - fetched_at) > 86400::BIGINT * 1000000
