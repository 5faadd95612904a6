"""DuckDB equivalents of the text queries, limited to the columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL)} AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT node,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), links AS MATERIALIZED (
    SELECT pair.node, pair.other
    FROM (SELECT a.node, b.node AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pair
    JOIN sizes mine ON mine.node = pair.node JOIN sizes theirs ON theirs.node = pair.other
    WHERE 100 * shared >= 80 * (mine.size + theirs.size - shared)
), reached AS (
    SELECT node, node AS other FROM worded
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
)
SELECT me.doc_id, coalesce(size, 0) AS n_shingles, min(member.doc_id) AS component_id,
       count(*) AS component_size
FROM worded me LEFT JOIN sizes USING (node) JOIN reached USING (node)
JOIN worded member ON member.node = reached.other
GROUP BY me.node, me.doc_id, size
"""

QUALITY_MEASURES = rf"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, coalesce(text, '') AS text,
           {_WORDS_SQL.format(text="text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT node, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT node, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded)
    WINDOW onward AS (PARTITION BY node ORDER BY place) QUALIFY phrase IS NOT NULL
), repeats AS (
    SELECT node, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY node, phrase) > 1), range(3) t(step)
    GROUP BY node
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (node)
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
    GROUP BY vec_id
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_inner_product(asking.vector, offered.vector) AS score
    FROM usable asking JOIN usable offered
      ON asking.vec_id != offered.vec_id AND len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {_ASCII_LOWER_SQL} AS lowered
    FROM documents
), uses AS MATERIALIZED (
    SELECT node, lang, source,
           unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS MATERIALIZED (
    SELECT lang, term, count(*) AS n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT node) >= 3
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM texts
), shares AS MATERIALIZED (
    SELECT lang, source, term, q, coalesce(own, 0) AS count,
           1 + 1000000000::HUGEINT * (count + 1)
               // sum(count + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own FROM uses GROUP BY ALL)
      USING (lang, source, term)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
