SELECT owner, start_ts AS ts, records, domains, kind FROM activities_by_gap WHERE gap_ms = 0
