-- How the word use of sources differs within a language: pairs of sources, and each source's leading terms.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), langs AS (
  SELECT lang, sum(n)::HUGEINT AS total, count(*) AS v FROM kept GROUP BY lang
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT lang, source, term, count(w.doc)::HUGEINT AS n, any_value(k.n) AS lang_n
  FROM groups JOIN kept k USING (lang) LEFT JOIN words w USING (lang, source, term) GROUP BY ALL
), shares AS (
  SELECT c.lang, source, term, c.n,
    1 + 1000000000 * (c.n + 1) // (sum(c.n) OVER (PARTITION BY c.lang, source) + v)::HUGEINT AS p,
    1 + 1000000000 * (lang_n + 1) // (total + v) AS q
  FROM counts c JOIN langs USING (lang)
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum((s.p - o.p) * (s.p - o.p) // o.p) FROM shares s JOIN shares o USING (lang, term)
              WHERE s.lang = a.lang AND s.source = a.source AND o.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
