"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

from nightledger.llm.url_filter import BLOCKED_HOST_WORDS

NEAR_DUPLICATE_LINKS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM word QUALIFY place <= greatest(n - 4, 1)
),
held AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
link AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, link.other FROM reached JOIN link ON reached.other = link.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM held WHERE held.doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM link WHERE link.doc_id = documents.doc_id) AS n_links
FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"SELECT * EXCLUDE (n_links) FROM ({NEAR_DUPLICATE_LINKS})"

URL_VERDICTS = rf"""
WITH address AS (
    SELECT page_id,
           regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['h', 'p', 'r'])
               AS part,
           translate(part['h'],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part['p'] AS path,
           lower(host || path || part['r']) AS whole
    FROM pages
),
judged AS (
    SELECT page_id, host, path,
           CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
                WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
                WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
                WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
                WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/'
           END AS rule,
           list_filter({list(BLOCKED_HOST_WORDS)},
                       lambda word: word IN regexp_extract_all(host, '[a-z0-9]+'))[1] AS unwanted,
           CASE WHEN rule IS NOT NULL THEN NULL
                WHEN unwanted IS NOT NULL THEN 'host:' || unwanted
                WHEN whole LIKE '%/wp-admin/%' THEN '/wp-admin/'
                WHEN regexp_matches(whole, '/wp-login\.php([^a-z0-9]|$)') THEN '/wp-login.php^'
                WHEN whole LIKE '%/cgi-bin/%' THEN '/cgi-bin/'
                WHEN whole LIKE '%/checkout/%?%' THEN '/checkout/*?'
                WHEN regexp_matches(whole, '[^a-z0-9]add-to-cart=') THEN '^add-to-cart='
           END AS pattern
    FROM address
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('org/', 'com/fr/') THEN 'allow'
            WHEN rule IS NOT NULL OR pattern IS NOT NULL OR host = '' THEN 'block'
            ELSE 'allow' END AS verdict,
       pattern
FROM judged
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
word AS (
    SELECT is_item, id, row_no, len(words) AS n, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
),
width AS (SELECT DISTINCT least(n, 10) AS width FROM word WHERE is_item),
phrase AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY row_no, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM word JOIN width ON NOT is_item OR width = least(n, 10)
    QUALIFY place + width - 1 <= n
),
hit AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM phrase doc JOIN phrase item ON doc.phrase = item.phrase
    WHERE item.is_item AND NOT doc.is_item
),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
"""
