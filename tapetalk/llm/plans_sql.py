"""Brute-force DuckDB reference queries for the corpus plans that can be expressed in SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
  SELECT *, width = 20 AND row_number() OVER earlier > 1 AS seen
  FROM passages
  WINDOW earlier AS (PARTITION BY passage ORDER BY doc_id, place)
), covered AS (
  SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

LINE_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM placed
), common AS (
  SELECT folded, max(doc_id) AS keeper
  FROM keyed
  WHERE length(folded) >= 40
  GROUP BY folded
  HAVING count(DISTINCT doc_id) >= 5
), judged AS (
  SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (folded)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
  FROM embeddings
  WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
  SELECT query.vec_id AS query_id, other.vec_id,
         coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)
           AS score
  FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
  WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
  SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id),
               NULL) AS refers_to
  FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
"""

_FOLDED_WORDS = r"""
regexp_extract_all(
  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
  SELECT item_id, {_FOLDED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), passages AS (
  SELECT item_id, width,
         unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS passage
  FROM items
  WHERE width > 0
), texts AS (
  SELECT doc_id, {_FOLDED_WORDS} AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
  SELECT doc_id, place, list(word) OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
  FROM placed
), candidates AS (
  SELECT doc_id, place, unnest([words[1:n] FOR n IN range(1, len(words) + 1)]) AS passage FROM ahead
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
  FROM candidates JOIN passages USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
