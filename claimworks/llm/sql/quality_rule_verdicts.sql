WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (
        FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_dup_lines <= 30 * len(lines)
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * len(regexp_extract_all(text, '\p{Lu}')) <= 40 * word_chars
        AND 100 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}')))
            <= 20 * n_words
        AND 100 * len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•‣◦] ')))
            <= 90 * len(lines)
        AND 100 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
            <= 30 * len(lines) AS kept
FROM measured
