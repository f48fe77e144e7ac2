WITH compared AS (
    SELECT domain, id, field_name,
           bool_or(epoch_ms(ts) < '2024-07-01') AS existed,
           count(*) FILTER (epoch_ms(ts) >= '2024-07-01') AS events,
           last(coalesce(text, number::VARCHAR) ORDER BY ts, seq) FILTER (epoch_ms(ts) < '2024-07-01')
               IS DISTINCT FROM last(coalesce(text, number::VARCHAR) ORDER BY ts, seq) AS differs
    FROM field_values WHERE epoch_ms(ts) < '2024-10-01' GROUP BY ALL
)
SELECT domain, id, IF(existed, 'changed', 'added') AS change_type,
       coalesce(string_agg(field_name, ',' ORDER BY field_name) FILTER (differs), '') AS changed_fields, events
FROM compared GROUP BY domain, id, existed, events HAVING NOT existed OR bool_or(differs)
