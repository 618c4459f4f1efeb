-- Last element of the displayed text range.
SELECT id, CASE WHEN len(display_text_range) > 0 THEN display_text_range[len(display_text_range)] END AS text_length
FROM raw_posts
