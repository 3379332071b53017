"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), copies AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS is_copy, first(page_id) OVER same AS original
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_copy THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_copy THEN original END AS refers_to
FROM copies
"""

# SQL fragments that collect each conversation's turns into a list and build a trie from a ``sequences`` table of them.
NUMBERED_TURNS = """numbered AS (
    SELECT conv_id, list({role: role, text: text} ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WHERE conv_id IS NOT NULL GROUP BY conv_id
)"""
TRIE_OF_SEQUENCES = r"""nodes AS (
    SELECT turns[1:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           count(DISTINCT turns[depth + 1]) FILTER (depth < len(turns)) AS n_children,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM sequences) GROUP BY ALL
), subtrees AS (
    SELECT prefix[1:top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * len(regexp_extract_all(prefix[-1].text, '[^\x20\x09-\x0D]+'))) AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes) GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, own.n_children, n_leaves,
       coalesce(saved_tokens, 0)::BIGINT AS saved_tokens, sha256(coalesce(own.ends, '')) AS ends_sha256
FROM nodes AS own JOIN subtrees USING (prefix)
LEFT JOIN nodes AS parent ON parent.depth = own.depth - 1 AND parent.prefix = own.prefix[1:own.depth - 1]
"""

CONVERSATION_TRIE = (
    f"WITH {NUMBERED_TURNS}, sequences AS (FROM numbered), {TRIE_OF_SEQUENCES}"
)

_TERMS = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL
), factors AS (
    SELECT doc_id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
