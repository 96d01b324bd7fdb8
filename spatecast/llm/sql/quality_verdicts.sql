WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
), triples AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM places WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY row_id, triple) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT (base_failed OR 2 * n_dup_lines > len(lines) OR 100 * n_symbols > 3 * length(content)
        OR 2 * len(regexp_extract_all(content, '\p{Lu}')) > length(content)
        OR 100 * len(regexp_extract_all(content, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 40 * length(content)) AS kept
FROM parts LEFT JOIN covered USING (row_id)
