"""Each job's rows equal those of its reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import pytest

from sql_comparison import compare_with_sql
from kestrel.plans import census, follows, landing, ratings
from kestrel.streaming import feeds, words

# (job, reference SQL, rows must come in the SQL's order)
CASES = {
    "lowest_rating": (ratings.lowest_rating_job, ratings.LOWEST_RATING_SQL, True),
    "lowest_valid_rating": (ratings.lowest_valid_rating_job, ratings.LOWEST_VALID_RATING_SQL, True),
    "top_occupations": (ratings.top_occupations_job, ratings.TOP_OCCUPATIONS_SQL, True),
    "top_occupations_per_group": (ratings.top_occupations_per_group_job, ratings.TOP_OCCUPATIONS_PER_GROUP_SQL, False),
    "genre_share": (ratings.genre_share_job, ratings.GENRE_SHARE_SQL, True),
    "genre_share_rounded": (ratings.genre_share_rounded_job, ratings.GENRE_SHARE_ROUNDED_SQL, True),
    "movie_avg_rating": (ratings.movie_avg_rating_job, ratings.MOVIE_AVG_RATING_SQL, False),
    "rating_sq_deviation": (ratings.rating_sq_deviation_job, ratings.RATING_SQ_DEVIATION_SQL, False),
    "rating_stddev": (ratings.rating_stddev_job, ratings.RATING_STDDEV_SQL, False),
    "movie_rating_stddev": (ratings.movie_rating_stddev_job, ratings.MOVIE_RATING_STDDEV_SQL, False),
    "movie_rating_sq_deviation": (ratings.movie_rating_sq_deviation_job, ratings.MOVIE_RATING_SQ_DEVIATION_SQL, False),
    "ratings_validation": (ratings.ratings_validation_job, ratings.RATINGS_VALIDATION_SQL, False),
    "latest_user_ratings": (ratings.latest_user_ratings_job, ratings.LATEST_USER_RATINGS_SQL, False),
    "movie_rating_summary": (ratings.movie_rating_summary_job, ratings.MOVIE_RATING_SUMMARY_SQL, False),
    "genre_avg_rating": (ratings.genre_avg_rating_job, ratings.GENRE_AVG_RATING_SQL, False),
    "top_movies_per_genre": (ratings.top_movies_per_genre_job, ratings.TOP_MOVIES_PER_GENRE_SQL, False),
    "rating_histogram": (ratings.rating_histogram_job, ratings.RATING_HISTOGRAM_SQL, False),
    "user_activity_stats": (ratings.user_activity_stats_job, ratings.USER_ACTIVITY_STATS_SQL, False),
    "demographic_rating_stats": (ratings.demographic_rating_stats_job, ratings.DEMOGRAPHIC_RATING_STATS_SQL, False),
    "occupation_top_genre": (ratings.occupation_top_genre_job, ratings.OCCUPATION_TOP_GENRE_SQL, False),
    "controversial_movies": (ratings.controversial_movies_job, ratings.CONTROVERSIAL_MOVIES_SQL, True),
    "top_rated_movies": (ratings.top_rated_movies_job, ratings.TOP_RATED_MOVIES_SQL, True),
    "movie_rating_trend": (ratings.movie_rating_trend_job, ratings.MOVIE_RATING_TREND_SQL, False),
    "user_genre_affinity": (ratings.user_genre_affinity_job, ratings.USER_GENRE_AFFINITY_SQL, False),
    "state_naics_tons": (census.state_naics_tons_job, census.STATE_NAICS_TONS_SQL, False),
    "occupation_rating_stats": (ratings.occupation_rating_stats_job, ratings.OCCUPATION_RATING_STATS_SQL, False),
    "clean_state_population": (census.clean_state_population_job, census.CLEAN_STATE_POPULATION_SQL, False),
    "clean_state_freight": (census.clean_state_freight_job, census.CLEAN_STATE_FREIGHT_SQL, False),
    "population_tons_left": (census.population_tons_left_job, census.POPULATION_TONS_LEFT_SQL, False),
    "population_tons_by_population": (census.population_tons_by_population_job, census.POPULATION_TONS_BY_POPULATION_SQL, False),
    "population_tons_full": (census.population_tons_full_job, census.POPULATION_TONS_FULL_SQL, False),
    "population_tons_inner": (census.population_tons_inner_job, census.POPULATION_TONS_INNER_SQL, False),
    "population_tons_sql": (census.population_tons_sql_job, census.POPULATION_TONS_INNER_SQL, False),
    "freight_marker_report": (census.freight_marker_report_job, census.FREIGHT_MARKER_REPORT_SQL, False),
    "state_tons_share": (census.state_tons_share_job, census.STATE_TONS_SHARE_SQL, False),
    "tons_per_capita": (census.tons_per_capita_job, census.TONS_PER_CAPITA_SQL, False),
    "state_mode_tons": (census.state_mode_tons_job, census.STATE_MODE_TONS_SQL, False),
    "freight_cube": (census.freight_cube_job, census.FREIGHT_CUBE_SQL, False),
    "freight_haul_profile": (census.freight_haul_profile_job, census.FREIGHT_HAUL_PROFILE_SQL, False),
    "stream_trending_words": (feeds.stream_trending_words_job, feeds.STREAM_TRENDING_WORDS_SQL, False),
    "stream_feed_sessions": (feeds.stream_feed_sessions_job, feeds.STREAM_FEED_SESSIONS_SQL, False),
    "file_manifest": (landing.file_manifest_job, landing.FILE_MANIFEST_SQL, False),
    "batch_files": (landing.batch_files_job, landing.BATCH_FILES_SQL, False),
    "parse_rating_files": (landing.parse_rating_files_job, landing.PARSE_RATING_FILES_SQL, False),
    "load_landed_ratings": (landing.load_landed_ratings_job, landing.LOAD_LANDED_RATINGS_SQL, False),
    "parse_follow_lines": (follows.parse_follow_lines_job, follows.PARSE_FOLLOW_LINES_SQL, False),
    "follow_graph": (follows.follow_graph_job, follows.FOLLOW_GRAPH_SQL, False),
    "follower_counts": (follows.follower_counts_job, follows.FOLLOWER_COUNTS_SQL, False),
    "mutual_follows": (follows.mutual_follows_job, follows.MUTUAL_FOLLOWS_SQL, False),
    "edge_quality_report": (follows.edge_quality_report_job, follows.EDGE_QUALITY_REPORT_SQL, False),
    "classify_words": (words.classify_words_job, words.CLASSIFY_WORDS_SQL, False),
    "classify_words_batch": (words.classify_words_batch_job, words.CLASSIFY_WORDS_SQL, False),
    "stream_class_counts": (words.stream_class_counts_job, words.STREAM_CLASS_COUNTS_SQL, False),
    "stream_class_counts_per_minute": (words.stream_class_counts_per_minute_job, words.STREAM_CLASS_COUNTS_PER_MINUTE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    compare_with_sql(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql, ordered = CASES[name]
    compare_with_sql(job(spark, odd), odd, sql, ordered)
