WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, list_filter([
            if(len(words) < 200, 'A', NULL),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', NULL),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)
        ], lambda letter: letter IS NOT NULL) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), steps AS (
    SELECT [a.l, b.l, c.l, d.l, e.l] AS applied, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.l, b.l, c.l, d.l, e.l]) = 5
), fates AS (
    SELECT *, list_contains(failed, applied[step]) AS fails,
        list_has_any(failed, applied[:step - 1]) AS gone
    FROM judged, steps
)
SELECT part, array_to_string(applied, '') AS filter_order, step,
    count(*) FILTER (NOT gone AND NOT fails) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, applied[step])::BIGINT AS shapley
FROM fates GROUP BY part, applied, step
