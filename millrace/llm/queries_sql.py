"""Brute-force DuckDB reference SQL for the corpus queries, or for their exactly computed columns."""

from millrace.llm.line_dedup import MAX_RATIO, MIN_PAGES

_FINITE_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

TOP_INNER_PRODUCTS_SQL = f"""
    WITH whole AS (SELECT vec_id, list_transform(v, lambda x: floor(64 * x)) AS v FROM ({_FINITE_VECTORS_SQL}))
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
    ) QUALIFY rank <= 20
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
    WITH pages AS (
        SELECT *, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages FROM documents
    ), numbered AS (
        SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages
    ), counted AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS on_pages
        FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered)
    ), judged AS (
        SELECT doc_id, line, position,
               content <> '' AND on_pages >= {MIN_PAGES} AND on_pages / site_pages > {MAX_RATIO}::DOUBLE AS dropped
        FROM counted
    ), rebuilt AS (
        SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
               coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text
        FROM judged GROUP BY doc_id
    )
    SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped, rebuilt.text
    FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

UNIGRAM_SCORES_SQL = r"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), vocabulary AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM vocabulary)
    SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
    FROM totals, tokens LEFT JOIN vocabulary USING (token) GROUP BY doc_id, n
"""

COSINE_COMPONENTS_SQL = f"""
    WITH RECURSIVE usable AS (SELECT * FROM ({_FINITE_VECTORS_SQL}) WHERE len(list_filter(v, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b
        ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95::DOUBLE
    ), reachable AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
           min(other) AS component_id, min(other) = vec_id AS kept
    FROM reachable GROUP BY vec_id
"""
