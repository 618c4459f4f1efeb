-- Deliveries with a whole-term keyword match, ignoring case.
SELECT * FROM status_stream
WHERE text IS NOT NULL
  AND len(list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), lambda t: t IN ('virus', 'vantor', 'pellam'))) > 0
