"""DuckDB SQL for the reports that SQL can state. Each does by brute force what its operator does at scale."""

HOST_QUALITY = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS body,
            nullif(regexp_replace(lower(trim(source)), '^(\w+://)?(www\.)?([^/:]*).*', '\3'), '') AS host,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), windows AS (
        SELECT entry, place,
            list(word) OVER (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
        FROM (SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ), repeats AS (
        SELECT entry, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM windows WHERE len(words) = 5 QUALIFY count(*) OVER (PARTITION BY entry, words) > 1), range(5) s(step)
        GROUP BY entry
    ), checked AS (
        SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
            len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS repeated,
            n_words < 10 OR 100 * repeated > 20 * n_words AS base_failed,
            base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 60 * len(lines)
                OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words AS rules_failed
        FROM texts LEFT JOIN repeats USING (entry)
    ), hosts AS (
        SELECT host, count(*) AS n, count_if(rules_failed) AS failures FROM checked WHERE host IS NOT NULL GROUP BY host
    ), prior AS (
        SELECT avg(failures / n) AS mean, var_samp(failures / n) AS spread, avg(1 / n) AS noise,
            if(spread > 0 AND noise < 1, (spread / (mean * (1 - mean)) - noise) / (1 - noise), 0) AS correlation,
            greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength
        FROM hosts
    ), verdicts AS (
        SELECT host, (failures + mean * strength) / (n + strength) AS rate,
            rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > greatest(0.5, mean) AS blocked
        FROM hosts, prior
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
        NOT rules_failed AND blocked IS NOT TRUE AS kept, rules_failed, host, rate AS host_rate,
        blocked IS TRUE AS host_blocked
    FROM checked LEFT JOIN verdicts USING (host)
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS entry, doc_id, item_id, is_item,
            regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT *, false AS is_item FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
    ), windows AS (
        SELECT entry, item_id, is_item, place,
            list(word) OVER (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM (SELECT entry, item_id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ), wanted AS (
        SELECT item_id, words, len(words) AS size FROM windows WHERE is_item AND (place = 1 OR len(words) = 10)
    ), hits AS (
        SELECT entry, wanted.item_id::VARCHAR AS item, unnest(range(place, place + wanted.size)) AS word
        FROM windows CROSS JOIN (SELECT DISTINCT size FROM wanted) sizes
        JOIN wanted ON windows.words[1:sizes.size] = wanted.words
        WHERE NOT is_item
    )
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT entry, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (entry)
    GROUP BY entry, doc_id, n_words
"""

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE texts AS MATERIALIZED (
        SELECT row_number() OVER () AS entry, doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT entry, string_agg(word, ' ') OVER ahead AS shingle
        FROM (SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW ahead AS (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER ahead = 4
    ), sets AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY entry) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT a.entry, b.entry AS other FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.entry <> b.entry
        GROUP BY a.entry, b.entry, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached(entry, doc_id) AS (
        SELECT entry, doc_id FROM texts UNION SELECT other, doc_id FROM reached JOIN links USING (entry)
    )
    SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.entry = texts.entry) AS n_shingles,
        (SELECT min(doc_id) FROM reached WHERE reached.entry = texts.entry) AS component_id,
        (SELECT count(*) FROM links WHERE links.entry = texts.entry) AS n_links
    FROM texts
"""
