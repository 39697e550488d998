-- The measurements behind the base policy, and whether a document fails it.
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10))
     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
windows AS (
  SELECT document, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS run
  FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
  WINDOW in_text AS (PARTITION BY document ORDER BY place)),
repeats AS (
  SELECT document, count(DISTINCT covered) AS covered
  FROM (SELECT document, unnest([place, place + 1, place + 2]) AS covered
        FROM (SELECT * FROM windows QUALIFY count(run) OVER (PARTITION BY document, run) > 1))
  GROUP BY document)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(covered, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (document)
