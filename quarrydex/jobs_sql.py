"""Reference SQL (DuckDB dialect) for the jobs in :mod:`quarrydex.jobs`, used as tests.

Each constant computes, over the four input tables registered as views under their own names,
what the job of the same name returns. The SQL is written independently from the DataFrame
code: JSON is decoded with DuckDB's casts, winners with window functions and routing with an
ASOF join. Default parameters are derived the same way the jobs derive them: the terms with
the most list entries (ties by term).
"""

# Index lines decoded into records, postings and scores; shared by the index queries.
INDEX_CTES = r"""
lines AS (
  SELECT line_id, segment, prefix, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT'
              THEN CAST(line::JSON AS MAP(VARCHAR, JSON)) END AS m
  FROM index_lines
),
kv AS (
  SELECT line_id, segment, prefix, e.key AS term, e.value AS v
  FROM (SELECT line_id, segment, prefix, unnest(map_entries(m)) AS e FROM lines WHERE m IS NOT NULL)
),
kv_ok AS MATERIALIZED (
  SELECT *, json_type(v) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(CAST(v AS JSON[]), lambda x: json_type(x) = 'OBJECT')), true) AS ok
  FROM kv
),
bad_line_ids AS (SELECT DISTINCT line_id FROM kv_ok WHERE NOT ok),
valid_lines AS MATERIALIZED (
  SELECT * FROM lines WHERE m IS NOT NULL AND right(trim(line), 1) = '}'
    AND line_id NOT IN (SELECT line_id FROM bad_line_ids)
),
term_lines AS MATERIALIZED (SELECT kv.* FROM kv WHERE line_id IN (SELECT line_id FROM valid_lines)),
records AS MATERIALIZED (
  SELECT segment, prefix, term, line_id, CAST(json_array_length(v) AS INTEGER) AS doc_freq, v
  FROM term_lines
  QUALIFY row_number() OVER (PARTITION BY segment, term ORDER BY line_id) = 1
),
entries AS (
  SELECT segment, term, doc_freq, CAST(o - 1 AS INTEGER) AS ordinal, CAST(v AS JSON[])[o] AS ent
  FROM (SELECT *, generate_subscripts(CAST(v AS JSON[]), 1) AS o FROM records)
),
entry_fields AS (
  SELECT segment, term, doc_freq, ordinal,
         map_keys(CAST(ent AS MAP(VARCHAR, JSON)))[1] AS k,
         list_transform(TRY_CAST(map_values(CAST(ent AS MAP(VARCHAR, JSON)))[1] AS VARCHAR[]),
                        lambda x: TRY_CAST(x AS DOUBLE)) AS listed,
         list_transform(listed, lambda x: CAST(trunc(x) AS INTEGER)) AS positions
  FROM entries
),
postings AS MATERIALIZED (
  SELECT segment, term, ordinal, doc_freq, CAST(k AS BIGINT) AS doc_id, positions[1] AS first_pos, positions, listed
  FROM entry_fields
  WHERE regexp_full_match(k, '[0-9]{1,18}') AND len(positions) > 0
    AND list_bool_and(list_transform(positions, lambda x: x IS NOT NULL))
),
scored AS MATERIALIZED (
  SELECT *, (doc_freq - ordinal) * (CAST(100 AS DOUBLE) / doc_freq) AS score FROM postings
),
hot AS MATERIALIZED (
  SELECT term, row_number() OVER (ORDER BY entries DESC, term) AS rn
  FROM (SELECT term, sum(doc_freq) AS entries FROM records GROUP BY term)
),
term_hits_all AS MATERIALIZED (
  SELECT term, doc_id, sum(score) AS score, CAST(min(first_pos) AS INTEGER) AS first_pos
  FROM scored GROUP BY term, doc_id
),
hot_hits AS MATERIALIZED (
  SELECT hot.rn, t.doc_id, t.score, t.first_pos FROM term_hits_all t JOIN hot ON t.term = hot.term AND hot.rn <= 4
),
h1 AS (SELECT doc_id, score, first_pos FROM hot_hits WHERE rn = 1),
h2 AS (SELECT doc_id, score, first_pos FROM hot_hits WHERE rn = 2),
h3 AS (SELECT doc_id, score, first_pos FROM hot_hits WHERE rn = 3),
h4 AS (SELECT doc_id, score, first_pos FROM hot_hits WHERE rn = 4)
"""

# Articles, the cleaned shard map and routing; shared by the corpus queries.
CORPUS_CTES = r"""
article_parsed AS (
  SELECT line_id, shard_id, line_no, line,
         CASE WHEN regexp_matches(line, '^[0-9]+,[^,]*,[^,]*,')
              THEN TRY_CAST(regexp_extract(line, '^([0-9]+),', 1) AS BIGINT) END AS doc_id,
         regexp_extract(line, '^[0-9]+,([^,]*),', 1) AS url,
         regexp_extract(line, '^[0-9]+,[^,]*,([^,]*),', 1) AS title,
         regexp_extract(line, '(?s)^[0-9]+,[^,]*,[^,]*,(.*)$', 1) AS body
  FROM article_lines
),
articles AS MATERIALIZED (
  SELECT shard_id, doc_id, url, title, body, line_id FROM article_parsed WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shard_id, doc_id ORDER BY line_no) = 1
),
shard_map AS MATERIALIZED (
  SELECT shard_id, start_doc_id, lead(start_doc_id) OVER (ORDER BY start_doc_id) AS end_doc_id
  FROM (SELECT start_doc_id, max(shard_id) AS shard_id FROM shard_starts GROUP BY start_doc_id)
)
"""

_INDEX = "WITH " + INDEX_CTES
_BOTH = "WITH " + INDEX_CTES + "," + CORPUS_CTES
_CORPUS = "WITH " + CORPUS_CTES


def _fetch(hits: str) -> str:
    return f"""
routed AS (
  SELECT h.doc_id, h.score, h.first_pos, s.shard_id
  FROM {hits} h ASOF LEFT JOIN shard_map s ON h.doc_id >= s.start_doc_id
),
fetched AS (
  SELECT r.doc_id, r.shard_id, r.score, r.first_pos, a.url, a.title, a.body
  FROM routed r JOIN articles a ON a.shard_id = r.shard_id AND a.doc_id = r.doc_id
)"""


_SNIP = (
    "CASE WHEN greatest(first_pos - 30, 0) < least(first_pos + 30, length(body)) "
    "THEN substring(body, greatest(first_pos - 30, 0) + 1, "
    "least(first_pos + 30, length(body)) - greatest(first_pos - 30, 0)) ELSE '' END"
)

_FLAGSHIP = """
nested AS (
  SELECT y.* FROM (
    SELECT x.doc_id, x.score + c.score AS score, least(x.first_pos, c.first_pos) AS first_pos
    FROM (SELECT doc_id, sum(score) AS score, min(first_pos) AS first_pos
          FROM (SELECT * FROM h1 UNION ALL SELECT * FROM h2) GROUP BY doc_id) x
    JOIN h3 c USING (doc_id)) y
  WHERE y.doc_id NOT IN (SELECT doc_id FROM h4)
)"""

EXPLODE_POSTINGS_SQL = _INDEX + "SELECT segment, term, ordinal, doc_freq, doc_id, first_pos, positions FROM postings"

SCORE_POSTINGS_SQL = _INDEX + "SELECT segment, term, ordinal, doc_freq, doc_id, first_pos, score FROM scored"

FIRST_POSITION_SQL = _INDEX + """
SELECT segment, term, ordinal, doc_id, first_pos, list_min(positions) AS min_pos,
       coalesce(list_bool_and(list_transform(list_zip(listed[1:-2], listed[2:]), lambda p: p[1] <= p[2])), true) AS in_order
FROM postings"""

INGEST_INDEX_LINES_SQL = _INDEX + "SELECT segment, prefix, term, line_id, doc_freq FROM records"

TERM_DOCUMENT_FREQUENCY_SQL = _INDEX + """
SELECT r.term, r.list_entries, coalesce(p.postings, 0) AS postings, coalesce(p.documents, 0) AS documents
FROM (SELECT term, sum(doc_freq) AS list_entries FROM records GROUP BY term) r
LEFT JOIN (SELECT term, count(*) AS postings, count(DISTINCT doc_id) AS documents FROM postings GROUP BY term) p
USING (term)"""

REPEATED_INDEX_TERMS_SQL = _INDEX + """
SELECT segment, term, CAST(count(*) AS INTEGER) AS n_lines, min(line_id) AS winner_line_id,
       list_sort(list(line_id))[2:] AS loser_line_ids
FROM term_lines GROUP BY segment, term HAVING count(*) >= 2"""

DUPLICATE_POSTINGS_SQL = _INDEX + """
SELECT segment, term, doc_id, CAST(count(*) AS INTEGER) AS copies, list_sort(list(ordinal)) AS ordinals
FROM postings GROUP BY segment, term, doc_id HAVING count(*) >= 2"""

INDEX_QUALITY_REPORT_SQL = _INDEX + """
SELECT l.segment, l.lines, l.lines - l.valid AS bad_lines, coalesce(r.terms, 0) AS terms,
       coalesce(p.postings, 0) AS postings, coalesce(r.entries, 0) - coalesce(p.postings, 0) AS bad_entries,
       l.valid - coalesce(r.winning_lines, 0) AS shadowed_lines
FROM (SELECT segment, count(*) AS lines,
             count(*) FILTER (WHERE line_id IN (SELECT line_id FROM valid_lines)) AS valid
      FROM index_lines GROUP BY segment) l
LEFT JOIN (SELECT segment, count(*) AS terms, sum(doc_freq) AS entries, count(DISTINCT line_id) AS winning_lines
           FROM records GROUP BY segment) r USING (segment)
LEFT JOIN (SELECT segment, count(*) AS postings FROM postings GROUP BY segment) p USING (segment)"""

PREFIX_PARTITION_STATS_SQL = _INDEX + """
SELECT l.prefix, l.lines, coalesce(t.terms, 0) AS terms, coalesce(p.postings, 0) AS postings, l.bytes
FROM (SELECT prefix, count(*) AS lines, sum(octet_length(encode(line))) AS bytes FROM index_lines GROUP BY prefix) l
LEFT JOIN (SELECT prefix, count(*) AS terms FROM records GROUP BY prefix) t USING (prefix)
LEFT JOIN (SELECT r.prefix, count(*) AS postings FROM postings p JOIN records r USING (segment, term)
           GROUP BY r.prefix) p USING (prefix)"""

TERM_HITS_SQL = _INDEX + "SELECT doc_id, score, first_pos FROM h1"

HITS_AND_SQL = _INDEX + """
SELECT a.doc_id, a.score + b.score AS score, least(a.first_pos, b.first_pos) AS first_pos
FROM h1 a JOIN h2 b USING (doc_id)"""

HITS_OR_SQL = _INDEX + """
SELECT doc_id, sum(score) AS score, min(first_pos) AS first_pos
FROM (SELECT * FROM h1 UNION ALL SELECT * FROM h2) GROUP BY doc_id"""

HITS_NOT_SQL = _INDEX + "SELECT * FROM h1 WHERE doc_id NOT IN (SELECT doc_id FROM h2)"

MERGE_HITS_SQL = _INDEX + """
SELECT doc_id, sum(score) AS score, min(first_pos) AS first_pos
FROM (SELECT * FROM h1 UNION ALL SELECT * FROM h2 UNION ALL SELECT * FROM h1) GROUP BY doc_id"""

HITS_AND_MANY_SQL = _INDEX + """
SELECT a.doc_id, a.score + b.score + c.score AS score,
       least(a.first_pos, b.first_pos, c.first_pos) AS first_pos
FROM h1 a JOIN h2 b USING (doc_id) JOIN h3 c USING (doc_id)"""

NESTED_BOOLEAN_SQL = _INDEX + "," + _FLAGSHIP + " SELECT doc_id, score, first_pos FROM nested"

RANK_HITS_SQL = _INDEX + """
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS rank, doc_id, score, first_pos
FROM h1"""

READ_SHARD_MAP_SQL = _CORPUS + "SELECT shard_id, start_doc_id, end_doc_id FROM shard_map"

INGEST_ARTICLE_LINES_SQL = _CORPUS + "SELECT shard_id, doc_id, url, title, body, line_id FROM articles"

ROUTE_TO_SHARD_SQL = _BOTH + """
SELECT d.doc_id, s.shard_id
FROM (SELECT DISTINCT doc_id FROM postings) d ASOF LEFT JOIN shard_map s ON d.doc_id >= s.start_doc_id"""

SHARD_STATS_SQL = _CORPUS + """
SELECT l.shard_id, l.lines, coalesce(a.articles, 0) AS articles, a.min_doc_id, a.max_doc_id,
       coalesce(a.body_chars, 0) AS body_chars, m.start_doc_id, m.end_doc_id
FROM (SELECT shard_id, count(*) AS lines FROM article_lines GROUP BY shard_id) l
LEFT JOIN (SELECT shard_id, count(*) AS articles, min(doc_id) AS min_doc_id, max(doc_id) AS max_doc_id,
                  sum(length(body)) AS body_chars FROM articles GROUP BY shard_id) a USING (shard_id)
LEFT JOIN shard_map m USING (shard_id)"""

STALE_SHARD_ROWS_SQL = _CORPUS + """
SELECT s.shard_id, s.start_doc_id, s.shard_id <> m.shard_id AS loses_start,
       s.shard_id IN (SELECT shard_id FROM article_lines) AS has_file
FROM shard_starts s JOIN shard_map m USING (start_doc_id)
WHERE s.shard_id <> m.shard_id OR s.shard_id NOT IN (SELECT shard_id FROM article_lines)"""

MISPLACED_ARTICLES_SQL = _CORPUS + """
SELECT a.doc_id, a.shard_id AS file_shard_id, m.shard_id AS routed_shard_id, a.line_id
FROM articles a ASOF LEFT JOIN shard_map m ON a.doc_id >= m.start_doc_id
WHERE m.shard_id IS NULL OR m.shard_id <> a.shard_id"""

REPEATED_ARTICLE_IDS_SQL = _CORPUS + """
SELECT shard_id, doc_id, CAST(count(*) AS INTEGER) AS n_lines, min(line_no) AS winner_line_no,
       count(DISTINCT body) = 1 AS same_body
FROM article_parsed WHERE doc_id IS NOT NULL GROUP BY shard_id, doc_id HAVING count(*) >= 2"""

FETCH_ARTICLES_SQL = _BOTH + "," + _fetch("h1") + " SELECT * FROM fetched"

SNIPPET_SQL = _BOTH + "," + _fetch("h1") + f" SELECT doc_id, first_pos, {_SNIP} AS snippet FROM fetched"

POSITIONS_PAST_END_SQL = _BOTH + """,
routed AS (SELECT p.*, s.shard_id FROM postings p ASOF LEFT JOIN shard_map s ON p.doc_id >= s.start_doc_id)
SELECT r.segment, r.term, r.ordinal, r.doc_id, r.first_pos, CAST(length(a.body) AS INTEGER) AS body_length
FROM routed r JOIN articles a ON a.shard_id = r.shard_id AND a.doc_id = r.doc_id
WHERE r.first_pos >= length(a.body)"""

ARTICLES_WITHOUT_POSTINGS_SQL = _BOTH + """
SELECT shard_id, doc_id, CAST(length(body) AS INTEGER) AS body_length FROM articles
WHERE doc_id NOT IN (SELECT doc_id FROM postings)"""

SEARCH_SQL = _BOTH + "," + _FLAGSHIP + "," + _fetch("nested") + f"""
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score, first_pos, url, title, {_SNIP} AS snippet
FROM fetched"""

TOP_K_SEARCH_SQL = "SELECT * FROM (" + SEARCH_SQL + ") WHERE rank <= 10"

WRITE_HITS_SQL = _INDEX + "," + _FLAGSHIP + " SELECT doc_id, score, first_pos FROM nested"

WRITE_RESULTS_SQL = (
    "SELECT rank, '[' || url || ', ' || title || ', ' || snippet || ']' AS line FROM (" + SEARCH_SQL + ")"
)

DEDUPE_SEARCH_LOG_SQL = """
SELECT DISTINCT request_id, requested_at, logged_at, session_key, client, query_text, max_results FROM search_log"""

LATE_REQUEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM search_log),
d AS (SELECT CAST(to_timestamp(floor(epoch_us(requested_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(logged_at) - epoch_us(requested_at)) / 1e6 AS delay FROM r)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE delay > 3600) AS late, CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM d GROUP BY day"""

LEAD_KEYWORD_SQL = """
SELECT DISTINCT query_text, regexp_replace(split_part(query_text, ' ', 1), '[^A-Za-z]', '', 'g') AS keyword
FROM search_log WHERE query_text IS NOT NULL"""

NORMALIZE_QUERY_TEXT_SQL = r"""
WITH t AS (SELECT DISTINCT query_text FROM search_log WHERE query_text IS NOT NULL),
a AS (SELECT query_text, regexp_replace(nfc_normalize(query_text), '^[ \t]+|[ \t]+$', '', 'g') AS s FROM t),
b AS (SELECT query_text,
             CASE WHEN length(s) >= 2 AND starts_with(s, '"') AND ends_with(s, '"')
                  THEN regexp_replace(substring(s, 2, length(s) - 2), '^[ \t]+|[ \t]+$', '', 'g') ELSE s END AS s
      FROM a)
SELECT query_text, regexp_replace(s, '[ \t]+', ' ', 'g') AS normalized FROM b"""

ORACLES = {
    "explode_postings": EXPLODE_POSTINGS_SQL,
    "score_postings": SCORE_POSTINGS_SQL,
    "first_position": FIRST_POSITION_SQL,
    "ingest_index_lines": INGEST_INDEX_LINES_SQL,
    "term_document_frequency": TERM_DOCUMENT_FREQUENCY_SQL,
    "repeated_index_terms": REPEATED_INDEX_TERMS_SQL,
    "duplicate_postings": DUPLICATE_POSTINGS_SQL,
    "index_quality_report": INDEX_QUALITY_REPORT_SQL,
    "prefix_partition_stats": PREFIX_PARTITION_STATS_SQL,
    "term_hits": TERM_HITS_SQL,
    "hits_and": HITS_AND_SQL,
    "hits_or": HITS_OR_SQL,
    "hits_not": HITS_NOT_SQL,
    "merge_hits": MERGE_HITS_SQL,
    "hits_and_many": HITS_AND_MANY_SQL,
    "nested_boolean": NESTED_BOOLEAN_SQL,
    "rank_hits": RANK_HITS_SQL,
    "read_shard_map": READ_SHARD_MAP_SQL,
    "ingest_article_lines": INGEST_ARTICLE_LINES_SQL,
    "route_to_shard": ROUTE_TO_SHARD_SQL,
    "shard_stats": SHARD_STATS_SQL,
    "stale_shard_rows": STALE_SHARD_ROWS_SQL,
    "misplaced_articles": MISPLACED_ARTICLES_SQL,
    "repeated_article_ids": REPEATED_ARTICLE_IDS_SQL,
    "fetch_articles": FETCH_ARTICLES_SQL,
    "snippet": SNIPPET_SQL,
    "positions_past_end": POSITIONS_PAST_END_SQL,
    "articles_without_postings": ARTICLES_WITHOUT_POSTINGS_SQL,
    "search": SEARCH_SQL,
    "top_k_search": TOP_K_SEARCH_SQL,
    "write_hits": WRITE_HITS_SQL,
    "write_results": WRITE_RESULTS_SQL,
    "dedupe_search_log": DEDUPE_SEARCH_LOG_SQL,
    "late_request_report": LATE_REQUEST_REPORT_SQL,
    "lead_keyword": LEAD_KEYWORD_SQL,
    "normalize_query_text": NORMALIZE_QUERY_TEXT_SQL,
}
