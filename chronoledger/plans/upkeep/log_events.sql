-- The distinct events of the three logs that can be replayed.
SELECT DISTINCT * FROM log_rows WHERE id IS NOT NULL AND ts IS NOT NULL
