-- Each document's stupid-backoff trigram score under the counts of all other rows.
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS document, doc_id,
    [trim(lower(word), '!"''(),.:;?[]{}«»‘’“”…¡¿')
     FOR word IN regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')] AS words
  FROM documents),
places AS (
  SELECT document, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts),
trigrams AS (
  SELECT *, lag(w3, 2) OVER in_text AS w1, lag(w3) OVER in_text AS w2
  FROM places WINDOW in_text AS (PARTITION BY document ORDER BY place)),
counted AS (
  SELECT document, place,
    greatest(count(*) OVER () - count(*) OVER (PARTITION BY document), 1) AS c0,
    count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, document) AS c1,
    count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, document) AS c2,
    count(w1) OVER (PARTITION BY w1, w2, w3)
      - count(w1) OVER (PARTITION BY w1, w2, w3, document) AS c3
  FROM trigrams),
scored AS (
  SELECT document, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
    CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
         WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
         ELSE greatest(c1, 1) / c0 END AS ratio
  FROM counted WINDOW in_text AS (PARTITION BY document ORDER BY place))
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
  count(*) FILTER (c1 = 0) AS n_unknown,
  coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
  exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (document)
GROUP BY document, doc_id
