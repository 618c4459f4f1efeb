-- Ten best BM25 matches for every logged search request.
WITH c AS (
  SELECT status_id, arg_min(text, received_at) AS text FROM status_stream WHERE text IS NOT NULL GROUP BY status_id),
t AS (SELECT status_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks FROM c),
st AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avg_len FROM t),
rq AS (SELECT DISTINCT request_id, term FROM (
         SELECT request_id, unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+')) AS term FROM search_requests)),
p AS (SELECT status_id, len(toks) AS l, unnest(toks) AS term FROM t),
pt AS (SELECT status_id, term, l, count(*) AS tf FROM p WHERE term IN (SELECT term FROM rq) GROUP BY status_id, term, l),
dfq AS (SELECT term, count(*) AS n FROM pt GROUP BY term),
w AS (
  SELECT pt.status_id, pt.term,
         ln(1 + (st.n_docs - dfq.n + 0.5) / (dfq.n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * l / st.avg_len)) AS w
  FROM pt JOIN dfq USING (term) JOIN st ON true),
sc AS (SELECT request_id, status_id, round(sum(w), 6) AS score FROM rq JOIN w USING (term) GROUP BY request_id, status_id),
r AS (SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, status_id)::INTEGER AS rank,
             status_id, score FROM sc)
SELECT request_id, rank, status_id, score FROM r WHERE rank <= 10
