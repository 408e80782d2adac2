-- uses: dated_ratings
WITH delays AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE - first_day AS delay
    FROM dated_ratings
    WHERE rating_type IS NOT NULL AND first_day IS NOT NULL
)
SELECT rating_type, date_trunc('month', first_day)::DATE AS month_start, count(*) AS rating_count,
       count(*) FILTER (delay > 7) AS late_count, max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY rating_type, month_start
