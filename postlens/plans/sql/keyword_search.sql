-- Ten best BM25 matches of 'Vantor debate' among distinct live statuses.
WITH c AS (
  SELECT status_id, arg_min(screen_name, received_at) AS screen_name, arg_min(user_name, received_at) AS user_name,
         arg_min(text, received_at) AS text, arg_min(user_location, received_at) AS user_location,
         arg_min(created_at, received_at) AS created_at
  FROM status_stream WHERE text IS NOT NULL GROUP BY status_id),
t AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks FROM c),
f AS (SELECT status_id, len(toks) AS l,
             len(list_filter(toks, lambda x: x = 'vantor')) AS tf1,
             len(list_filter(toks, lambda x: x = 'debate')) AS tf2 FROM t),
st AS (SELECT count(*) AS n_docs, avg(l) AS avg_len,
              count(*) FILTER (WHERE tf1 > 0) AS n1, count(*) FILTER (WHERE tf2 > 0) AS n2 FROM f),
s AS (
  SELECT f.status_id,
         round(ln(1 + (st.n_docs - st.n1 + 0.5) / (st.n1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * l / st.avg_len))
             + ln(1 + (st.n_docs - st.n2 + 0.5) / (st.n2 + 0.5)) * tf2 * 2.2 / (tf2 + 1.2 * (0.25 + 0.75 * l / st.avg_len)), 6) AS score
  FROM f JOIN st ON true WHERE tf1 > 0 OR tf2 > 0)
SELECT row_number() OVER (ORDER BY score DESC, status_id)::INTEGER AS rank, c.status_id, screen_name, user_name, text,
       user_location, created_at, score
FROM s JOIN c USING (status_id)
ORDER BY score DESC, status_id LIMIT 10
