WITH worded AS (
    SELECT is_item, id, regexp_extract_all(regexp_replace(
        lower(text),
        '[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}'
            || '\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g'
    ), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    ) WHERE len(words) > 0
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item
), shingled AS (
    SELECT is_item, id, words, list_sort(list_distinct(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n:n + width - 1], ' ')
    ))) AS shingles
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 5)
), sought AS (
    SELECT * EXCLUDE (words), count(DISTINCT words) OVER (PARTITION BY shingle) > 8 AS in_template
    FROM (
        SELECT id AS item_id, min(id) OVER (PARTITION BY shingles) AS first_copy, words,
            len(shingles) AS size, unnest(shingles) AS shingle
        FROM shingled WHERE is_item
    )
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share,
        if(2 * count(*) FILTER (in_template) < size, first_copy, NULL) AS listed
    FROM (SELECT id, unnest(shingles) AS shingle FROM shingled WHERE NOT is_item)
    JOIN sought USING (shingle)
    GROUP BY id, item_id, first_copy, size HAVING 2 * count(*) >= size
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    first(item_id ORDER BY share DESC, item_id) AS closest_item, count(share) AS n_items,
    list_sort(list_distinct(list(listed))) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
