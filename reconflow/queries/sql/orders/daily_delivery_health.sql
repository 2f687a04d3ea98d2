WITH days AS (
    SELECT CASE WHEN request_key LIKE 'form:%' THEN 'form' WHEN request_key LIKE 'market:%' THEN 'market'
                ELSE 'other' END AS channel,
           received_at::DATE AS reply_date, count(*) AS attempts, count(*) FILTER (created) AS created,
           count(*) FILTER (status_code = 429) AS throttled,
           count(*) FILTER (status_code BETWEEN 400 AND 499 AND status_code != 429) AS refused,
           count(*) FILTER (NOT created AND coalesce(status_code, 0) NOT BETWEEN 400 AND 499) AS errors
    FROM parse_order_responses GROUP BY 1, 2
)
SELECT *, (attempts - created) / attempts AS failure_rate,
       (SELECT sum(attempts - created) / sum(attempts) FROM days week
        WHERE week.channel = days.channel
          AND week.reply_date BETWEEN days.reply_date - 6 AND days.reply_date) AS failure_rate_7d
FROM days
