-- What five text filters remove from each source in all 120 orders (DuckDB).
WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
  FROM documents
), failing AS (
  SELECT doc_id, part, {
    'A': len(w) < 200,
    'B': 100 * len(list_distinct(w)) < 50 * len(w),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS f
  FROM words
), known AS (
  SELECT doc_id, coalesce(bool_or(quality = 1), false) AS good, coalesce(bool_or(toxic = 1), false) AS toxic
  FROM labels GROUP BY doc_id
), docs AS (
  SELECT f.part, (CASE WHEN f.A THEN 'A' ELSE '' END) || (CASE WHEN f.B THEN 'B' ELSE '' END) || (CASE WHEN f.C THEN 'C' ELSE '' END)
           || (CASE WHEN f.D THEN 'D' ELSE '' END) || (CASE WHEN f.E THEN 'E' ELSE '' END) AS fails,
         count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM (SELECT doc_id, part, unnest(f) FROM failing) f LEFT JOIN known USING (doc_id) GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS own, filter_order[1:step - 1] AS earlier
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), cells AS (
  SELECT part, filter_order, step, own, n, good, toxic, fails,
         contains(fails, own) AS fails_own,
         len(earlier) > 0 AND len(fails) > 0 AND len(translate(fails, earlier, '')) < len(fails) AS gone
  FROM docs, steps
), report AS (
  SELECT part, filter_order, step, own,
         sum(n) FILTER (NOT fails_own AND NOT gone) AS kept,
         sum(n) FILTER (fails_own AND NOT gone) AS removed,
         sum(n) FILTER (fails_own AND gone) AS redundant,
         sum(n) FILTER (fails = own) AS unique_fails,
         sum(good) FILTER (fails_own AND NOT gone) AS good_lost,
         sum(toxic) FILTER (fails_own AND NOT gone) AS toxic_lost
  FROM cells GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       (sum(coalesce(removed, 0)) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM report
