"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Expects ``nodes(id)`` and ``links(a, b)``, with every edge listed in both directions.
_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reach.id, links.b FROM reach JOIN links ON reach.other = links.a
),
groups AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id
)"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 3, sign(len(w))) + 1)
    ]) AS shingles FROM words
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b FROM postings x JOIN postings y USING (shingle) WHERE x.id != y.id
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN groups USING (id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id != y.id
        AND CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.98 END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, unnest([array_to_string(w[i:i + size - 1], ' ')
        FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS place,
        unnest([array_to_string(w[i:i + size - 1], ' ')
            FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(w)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(w)"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
),
occurrences AS (
    SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM pieces, range(1, 4) sizes(size)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (FROM counts WHERE len(words) > 1 AND a >= 10),
longer AS (
    SELECT lang, a, unnest([words[2:], words[:2]]) AS inside, unnest([1, 0]) AS leftward
    FROM candidates WHERE len(words) = 3
),
extensions AS (
    SELECT lang, array_to_string(inside, ' ') AS phrase, max(a) AS commonest,
        sum(leftward)::BIGINT AS to_left, sum(1 - leftward)::BIGINT AS to_right
    FROM longer GROUP BY ALL
),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, x.a AS l, y.a AS r,
        (1000000::HUGEINT * c.a * c.a // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score,
    coalesce(to_left, 0) AS left_extensions, coalesce(to_right, 0) AS right_extensions
FROM weakest JOIN totals USING (lang) LEFT JOIN extensions USING (lang, phrase)
WHERE 100 * coalesce(commonest, 0) < 50 * a QUALIFY rank <= 2000"""
