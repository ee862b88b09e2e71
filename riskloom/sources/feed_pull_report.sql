-- Per pull: attempts, failures, loaded pages and records, declared total,
-- the failed page that ended the pull, and the fetch time span.
WITH attempts AS (
    SELECT pull_id, page, attempt, fetch_id, fetched_at,
           CASE WHEN http_status = 200 AND json_valid(body)
                THEN coalesce(json_type(body) = 'OBJECT'
                              AND json_type(body, '$.results') = 'ARRAY', false)
                ELSE false END AS good,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS good_body
    FROM feed_pages
),
pages AS (
    SELECT pull_id, page,
           count(*) AS attempts,
           count(*) FILTER (WHERE NOT good) AS failed_attempts,
           min(fetched_at) AS first_fetch,
           max(fetched_at) AS last_fetch,
           arg_min(good_body, (attempt, fetch_id)) FILTER (WHERE good) AS body
    FROM attempts GROUP BY pull_id, page
),
decided AS (
    SELECT *,
           min(CASE WHEN body IS NULL THEN page END) OVER (PARTITION BY pull_id) AS first_bad,
           min(CASE WHEN body IS NOT NULL
                     AND coalesce(json_extract(body, '$.has_more')::VARCHAR = 'true', false) = false
                    THEN page END) OVER (PARTITION BY pull_id) AS first_end
    FROM pages
),
loaded AS (
    SELECT *,
           body IS NOT NULL AND page < coalesce(first_bad, 2147483647)
                            AND page <= coalesce(first_end, 2147483647) AS is_loaded
    FROM decided
)
SELECT pull_id,
       sum(attempts)::BIGINT AS attempts,
       sum(failed_attempts)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE is_loaded) AS pages_loaded,
       coalesce(sum(json_array_length(body, '$.results')) FILTER (WHERE is_loaded), 0)::BIGINT AS records_loaded,
       arg_min(TRY_CAST(json_extract(body, '$.total')::VARCHAR AS BIGINT), page) FILTER (WHERE is_loaded) AS declared_total,
       min(CASE WHEN first_bad < coalesce(first_end, 2147483647) THEN first_bad END) AS failed_page,
       min(CASE WHEN first_bad < coalesce(first_end, 2147483647) THEN first_bad END) IS NULL AS complete,
       min(first_fetch) AS first_fetch,
       max(last_fetch) AS last_fetch
FROM loaded GROUP BY pull_id
