"""Brute-force DuckDB reference queries, used in tests to verify the exact parts of the corpus jobs' results."""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_CASE.format("coalesce(text, '')")

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle
        FROM (
            SELECT doc_id, place, n_words,
                concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
            FROM (
                SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
                FROM worded
            )
            WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        )
        WHERE place = 0 OR place + 4 <= n_words
    ),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
            FROM shingles AS x JOIN shingles AS y USING (shingle)
            GROUP BY ALL
        )
        JOIN sizes AS x ON x.doc_id = a
        JOIN sizes AS y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
    ),
    reachable(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, b FROM reachable JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""

BASE_LICENSE_PHRASES = rf"""
    WITH worded AS MATERIALIZED (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
    ),
    places AS (
        SELECT doc_id, place,
            CASE
                WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
                WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license'] THEN 'gpl'
                WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['all', 'rights', 'reserved']
                    THEN 'reserved'
            END AS label
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM worded LEFT JOIN places USING (doc_id)
    GROUP BY ALL"""

URL_RULE_VERDICTS = f"""
    WITH rules(verdict, site, start) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
            ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ),
    parsed AS (
        SELECT page_id, {_LOWER_CASE.format("regexp_extract(rest, '^[^/?#]*')")} AS host,
            regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path
        FROM (SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages)
    )
    SELECT page_id, host, path, site || start AS rule, verdict
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

EXACT_NEAREST_NEIGHBOURS = """
    WITH usable AS (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    )
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INTEGER) AS rank,
        vec_id, score
    FROM (
        SELECT asked.vec_id AS query_id, other.vec_id, list_distance(asked.vector, other.vector) AS score
        FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
        WHERE asked.vec_id % 100 = 0
    )
    QUALIFY rank <= 10"""
