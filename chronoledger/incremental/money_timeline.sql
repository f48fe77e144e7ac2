-- The timeline in epoch seconds, with only the money fields.
SELECT id, epoch(eff_from::TIMESTAMP)::BIGINT AS from_second,
       IF(is_current = 1, NULL, epoch(eff_to::TIMESTAMP)::BIGINT) AS to_second, credit_used, balance
FROM account_timeline
