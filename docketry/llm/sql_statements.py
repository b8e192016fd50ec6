"""Reference DuckDB SQL for three of the corpus queries, written for clarity rather than speed."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_id, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.row_id, q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.whole, c.whole)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.row_id <> c.row_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY length(r.host || r.path) DESC) = 1
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, source, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), words AS (
    SELECT text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT text_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY text_id ORDER BY place)
), repeated AS (
    SELECT text_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY text_id, three) > 1
    ), range(3) steps(step)
    GROUP BY text_id
), lines AS (
    SELECT text_id, source, length(line) AS chars,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                               '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normal
    FROM (SELECT text_id, source, unnest(lines) AS line FROM texts)
), held AS MATERIALIZED (
    SELECT *, count(DISTINCT text_id) OVER (PARTITION BY source, normal) AS holding
    FROM lines QUALIFY holding > 5
), holders AS MATERIALIZED (
    SELECT text_id, length(text) AS size, length(text) - 2 * chars AS oddness,
           sha256(text) AS digest,
           list_distinct(list_transform(
               list_zip(words, words[2:]),
               lambda two: regexp_replace(lower(concat_ws(' ', two[1], two[2])), '[0-9]+', '0', 'g')
           )) AS pairs
    FROM texts JOIN (SELECT text_id, sum(chars) AS chars FROM held GROUP BY text_id) USING (text_id)
), pivoted AS MATERIALIZED (
    SELECT held.*,
           first(text_id) OVER (PARTITION BY source, normal ORDER BY oddness, digest) AS pivot_id
    FROM held JOIN holders USING (text_id)
), removed AS (
    SELECT text_id, count(*) AS n_lines, sum(chars) AS chars
    FROM (
        SELECT l.text_id, l.chars
        FROM pivoted l
        JOIN holders a ON a.text_id = l.text_id
        JOIN holders b ON b.text_id = l.pivot_id
        QUALIFY count(DISTINCT CASE
            WHEN 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
             AND 100 * len(list_intersect(a.pairs, b.pairs))
                 >= 80 * greatest(len(a.pairs), len(b.pairs))
            THEN l.pivot_id ELSE l.text_id END) OVER (PARTITION BY source, normal) > 5
    )
    GROUP BY text_id
)
SELECT d.doc_id, len(t.words) AS n_words,
       length(regexp_replace(t.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t.text, '[#*$%&|<>]')) AS n_symbols,
       len(t.lines) - len(list_distinct(t.lines)) AS n_dup_lines,
       coalesce(p.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(p.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(r.chars, 0) <= 50 * length(t.text) AS kept,
       coalesce(r.n_lines, 0) AS n_removed_lines, coalesce(r.chars, 0)::BIGINT AS removed_chars
FROM documents d
JOIN texts t ON coalesce(d.text, '') = t.text AND d.source IS NOT DISTINCT FROM t.source
LEFT JOIN repeated p USING (text_id)
LEFT JOIN removed r USING (text_id)
"""
