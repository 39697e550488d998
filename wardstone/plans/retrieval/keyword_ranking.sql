-- Every document of "corpus", scored and ranked for every search of "searches".
WITH terms AS (
    SELECT search_id, lower(piece) AS term
    FROM (SELECT search_id, unnest(regexp_split_to_array(text, '\s+')) AS piece FROM searches)
    WHERE length(piece) > 3
), lowered AS MATERIALIZED (
    SELECT doc_id, lower(text) AS body FROM corpus
), occurrences AS (
    SELECT term, doc_id, (strlen(body) - strlen(replace(body, term, ''))) // strlen(term) AS times
    FROM lowered JOIN (SELECT DISTINCT term FROM terms) ON contains(body, term)
), points AS (
    SELECT search_id, doc_id, times FROM terms JOIN occurrences USING (term)
    UNION ALL
    SELECT search_id, unnest((SELECT list(doc_id) FROM corpus)), 0 FROM searches
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY sum(times) DESC, doc_id)::INTEGER AS place,
       doc_id, sum(times)::BIGINT AS score
FROM points
GROUP BY search_id, doc_id
