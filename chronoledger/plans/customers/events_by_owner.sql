-- The events of all logs with their owner.
SELECT log_events.*, coalesce(owner, id) AS owner FROM log_events LEFT JOIN product_records USING (domain, id)
