WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), spans AS (
    SELECT doc_id, place,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS span
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM spans
    WHERE len(span) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, span) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS total
    FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(symbols) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(total, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
