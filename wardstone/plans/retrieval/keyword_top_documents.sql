-- with searches: search_texts
-- with corpus: corpus_texts
-- with keyword_ranking
SELECT search_id AS item_id, place, doc_id, score FROM keyword_ranking WHERE place <= 2
