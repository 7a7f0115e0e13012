WITH rows AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM rows
),
kept AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
),
langs AS (
    SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY lang
),
groups AS (SELECT DISTINCT lang, source FROM rows),
counts AS (
    SELECT g.lang, g.source, k.term, k.lang_n, count(w.term) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN words w USING (lang, source, term)
    GROUP BY ALL
),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source),
shares AS (
    SELECT c.lang, c.source, c.term, c.n,
           1 + (1000000000::HUGEINT * (c.n + 2)) // (t.total + 2 * l.v) AS p,
           1 + (1000000000::HUGEINT * (c.lang_n + 2)) // (l.lang_total + 2 * l.v) AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN langs l USING (lang)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
),
parts AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(p.value, 0) AS value
    FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
    LEFT JOIN pairs p ON p.lang = g.lang AND p.source = g.source AND p.item = o.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts)
WHERE part = 'pair' OR rank <= 10
