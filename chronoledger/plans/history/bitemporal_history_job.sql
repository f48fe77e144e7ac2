-- Replays each record anew at every instant at which one of its events landed.
WITH instants AS (
    SELECT DISTINCT domain, id, landed_at AS known_from FROM log_events
), known AS (
    SELECT domain, id, seq, ts, known_from, {
        eff_to: coalesce(strftime(epoch_ms(lead(ts) OVER w), '%Y-%m-%d %H:%M:%S'), '2999-12-31 00:00:00'),
        account_id: first_value(data_account_id) OVER w,
        name: first_value(data_name) OVER w,
        address: coalesce(last_value(set_address IGNORE NULLS) OVER w, first_value(data_address) OVER w),
        email: coalesce(last_value(set_email IGNORE NULLS) OVER w, first_value(data_email) OVER w),
        phone_number: coalesce(last_value(set_phone_number IGNORE NULLS) OVER w,
                               first_value(data_phone_number) OVER w),
        card_id: coalesce(last_value(set_card_id IGNORE NULLS) OVER w, first_value(data_card_id) OVER w),
        savings_account_id: coalesce(last_value(set_savings_account_id IGNORE NULLS) OVER w,
                                     first_value(data_savings_account_id) OVER w),
        card_number: first_value(data_card_number) OVER w,
        credit_used: coalesce(last_value(set_credit_used IGNORE NULLS) OVER w,
                              first_value(data_credit_used) OVER w),
        monthly_limit: coalesce(last_value(set_monthly_limit IGNORE NULLS) OVER w,
                                first_value(data_monthly_limit) OVER w),
        balance: coalesce(last_value(set_balance IGNORE NULLS) OVER w, first_value(data_balance) OVER w),
        interest_rate_percent: coalesce(last_value(set_interest_rate_percent IGNORE NULLS) OVER w,
                                        first_value(data_interest_rate_percent) OVER w),
        status: coalesce(last_value(set_status IGNORE NULLS) OVER w, first_value(data_status) OVER w)
    } AS held
    FROM instants JOIN log_events USING (domain, id)
    WHERE landed_at <= known_from
    WINDOW w AS (PARTITION BY domain, id, known_from ORDER BY ts, seq)
), changed AS (
    SELECT * FROM known
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY domain, seq ORDER BY known_from)
)
SELECT domain, id, seq, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS eff_from, held.eff_to,
       known_from AT TIME ZONE 'UTC' AS known_from,
       lead(changed.known_from) OVER (PARTITION BY domain, seq ORDER BY changed.known_from)
           AT TIME ZONE 'UTC' AS known_to,
       held.* EXCLUDE (eff_to)
FROM changed
