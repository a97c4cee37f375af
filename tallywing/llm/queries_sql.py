"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_DOCUMENT_WORDS = f"""
docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
doc_words AS (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH {_DOCUMENT_WORDS},
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
windows AS (SELECT item, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0),
ahead AS (SELECT row_no, place,
    list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
    FROM doc_words),
passages AS (SELECT row_no, place, following[:width] AS passage
    FROM ahead, (SELECT DISTINCT len(passage) AS width FROM windows)),
hit_words AS (SELECT row_no, item, unnest(range(place, place + len(passage))) AS word
    FROM passages JOIN windows USING (passage)),
hits AS (SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS listed FROM hit_words GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_no)"""

# The columns of `license_scan` that are derived from the three base phrases.
BASE_LICENSES_SQL = f"""
WITH {_DOCUMENT_WORDS},
places AS (SELECT row_no, place, CASE
    WHEN (word, lead(word) OVER w) = ('cc', 'by') THEN 'cc-by'
    WHEN (word, lead(word) OVER w, lead(word, 2) OVER w) = ('general', 'public', 'license') THEN 'gpl'
    WHEN (word, lead(word) OVER w, lead(word, 2) OVER w) = ('all', 'rights', 'reserved') THEN 'reserved' END AS label
    FROM doc_words WINDOW w AS (PARTITION BY row_no ORDER BY place)),
found AS (SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
    string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels FROM places WHERE label IS NOT NULL GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN found USING (row_no)"""

# All columns of `katz_scores` except the Katz model's `score`.
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS MATERIALIZED (SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
    unnest(list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (SELECT row_number() OVER () AS row_no, * FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (train_tokens + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY row_no, doc_id, held_out, train_tokens"""
