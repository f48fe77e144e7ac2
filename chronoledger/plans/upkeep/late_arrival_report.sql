WITH arrivals AS (
    SELECT domain, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day, epoch_us(landed_at) // 1000 - ts AS lag_ms,
           EXISTS (SELECT 1 FROM log_events newer
                   WHERE newer.domain = event.domain AND newer.id = event.id
                     AND newer.ts > event.ts AND newer.landed_at < event.landed_at) AS overtaken
    FROM log_events event
)
SELECT domain, landed_day, count(*) AS events, count(*) FILTER (lag_ms > 3600000) AS over_hour,
       count(*) FILTER (lag_ms > 86400000) AS over_day, count(*) FILTER (overtaken) AS out_of_order,
       max(lag_ms) AS max_lag_ms
FROM arrivals GROUP BY ALL
