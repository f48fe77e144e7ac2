WITH RECURSIVE accounts AS (SELECT * FROM log_events WHERE domain = 'accounts'),
     marks AS (
         SELECT id, 'email' AS field, translate(trim(unnest([data_email, set_email]), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mark FROM accounts
         UNION SELECT id, 'phone', regexp_replace(unnest([data_phone_number, set_phone_number]), '[^0-9]', '', 'g')
               FROM accounts
         UNION SELECT id, 'savings', set_savings_account_id FROM accounts
     ),
     related AS (SELECT a.id, b.id AS other FROM marks a JOIN marks b USING (field, mark) WHERE mark <> ''),
     reached AS (
         SELECT DISTINCT id, id AS other FROM accounts
         UNION SELECT reached.id, related.other FROM reached JOIN related ON related.id = reached.other
     )
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
