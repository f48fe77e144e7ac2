SELECT gap_ms, kind, count(*) AS activities, sum(records)::BIGINT AS records, count(DISTINCT owner) AS owners
FROM activities_by_gap GROUP BY ALL
