"""Brute-force DuckDB reference queries that compute the expected output of the corpus jobs."""

_WORDS_EXPR = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )
"""

# Requires the CTEs ``items(id)`` and ``links(id, other)``. ``links`` must contain each edge in both directions.
_CONNECTED_COMPONENTS_SQL = """
    reachable(id, other) AS (
        SELECT id, id FROM items
        UNION
        SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
    ),
    linked AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reachable.id) AS n_links
        FROM reachable GROUP BY id
    )
"""

SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE words AS (SELECT doc_id AS id, {_WORDS_EXPR} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM words WHERE len(words) > 0
    ),
    items AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
    shared AS (
        SELECT a.id, b.id AS other, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.id <> b.id GROUP BY ALL
    ),
    links AS (
        SELECT shared.id, other FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
        WHERE 100 * n_shared >= 80 * (a.size + b.size - n_shared)
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN linked USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        FROM items
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
    ),
    links AS (
        SELECT a.id, b.id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
        WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM linked
"""

# Covers every output column of the language model job except the learned score.
WORD_FREQUENCY_SCORES = f"""
    WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, '')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
