"""Every query with reference SQL equals it, on the small tables and on the odd-rows copy."""

import os

import pytest

from oracle import compare
from postlens.plans import enrichment, explore, influence, live, search, streams
from postlens.plans.sql import available, reference_sql

QUERIES = {
    "state_sentiment": enrichment.state_sentiment,
    "resolve_location": enrichment.resolve_location,
    "match_state": enrichment.match_state,
    "match_cities": enrichment.match_cities,
    "load_cities": enrichment.load_cities,
    "filter_located": enrichment.filter_located,
    "subject_words": enrichment.subject_words,
    "subject_sentiment": enrichment.subject_sentiment,
    "subject_sentiment_sparse": enrichment.subject_sentiment_sparse,
    "state_map_table": enrichment.state_map_table,
    "sorted_states": enrichment.sorted_states,
    "date_parts": enrichment.date_parts_table,
    "language_scores": enrichment.language_scores,
    "detect_language": enrichment.detect_language,
    "detect_language_wide": enrichment.detect_language_wide,
    "keep_columns": explore.keep_columns,
    "parse_timestamp": explore.parse_timestamp,
    "text_length": explore.text_length,
    "client_name": explore.client_name,
    "extract_hashtags": explore.extract_hashtags,
    "user_attributes": explore.user_attributes,
    "present_values": explore.present_values,
    "preview": explore.preview,
    "original_posts": explore.original_posts,
    "null_profile": explore.null_profile,
    "time_range": explore.time_range,
    "distinct_counts": explore.distinct_counts,
    "value_counts": explore.value_counts,
    "field_frequencies": explore.field_frequencies,
    "numeric_summary": explore.numeric_summary,
    "hashtag_counts": explore.hashtag_counts,
    "top_hashtags": explore.top_hashtags,
    "posts_per_hour": explore.posts_per_hour,
    "posts_per_minute": explore.posts_per_minute,
    "histogram": explore.histogram,
    "mention_flags": explore.mention_flags,
    "mention_counts": explore.mention_counts,
    "hashtag_cooccurrence": explore.hashtag_cooccurrence,
    "content_words": explore.content_words,
    "word_counts": explore.word_counts,
    "top_words": explore.top_words,
    "systematic_sample": explore.systematic_sample,
    "minmax_normalize": influence.minmax_normalize,
    "influence_score": influence.influence_score,
    "influence_label": influence.influence_label,
    "keyword_search": search.keyword_search,
    "batch_keyword_search": search.batch_keyword_search,
    "stream_track": live.stream_track,
    "stream_route": live.stream_route,
    "to_wire_record": live.to_wire_record,
    "to_document": live.to_document,
    "posts_per_hour_by_topic": live.posts_per_hour_by_topic,
    "live_ingest": streams.live_ingest,
    "stream_sequence": streams.stream_sequence,
    "stream_publish": streams.stream_publish,
    "stream_dual_sink": streams.stream_dual_sink,
    "stream_to_index": streams.stream_to_index,
    "stream_posts_per_minute": streams.stream_posts_per_minute,
    "stream_state_sentiment": streams.stream_state_sentiment,
    "archive_ingest": enrichment.archive_ingest,
    "enrich_archive": enrichment.enrich_archive,
    "row_count": enrichment.row_count,
    "enrichment_stages": enrichment.enrichment_stages,
}


def test_every_reference_sql_has_a_query():
    assert set(available()) <= set(QUERIES)


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    return out


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(available()))
def test_matches_reference_sql(spark, name, tables_dir):
    ok, msg = compare(QUERIES[name](spark, tables_dir), reference_sql(name), tables_dir)
    assert ok, msg
