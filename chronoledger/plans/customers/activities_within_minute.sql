SELECT * EXCLUDE (gap_ms) FROM activities_by_gap WHERE gap_ms = 60000
