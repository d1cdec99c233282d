"""Every batch job equals the DuckDB SQL of its expected result on the sf0.01 tables."""

from __future__ import annotations

import pytest

from streamlytics.plans import feeds, keyed, sales, students, topics, traffic, words
from tests.conftest import assert_same_rows

CASES = [
    (feeds.purchase_funnel, feeds.FUNNEL_SQL),
    (traffic.stuck_light_sensors, traffic.STUCK_SQL),
    (feeds.session_length_profile, feeds.SESSION_LENGTHS_SQL),
    (topics.topic_consumer_lag, topics.CONSUMER_LAG_SQL),
    (students.student_report_cards, students.REPORT_CARDS_SQL),
    (feeds.action_transitions, feeds.TRANSITIONS_SQL),
    (feeds.daily_user_summary, feeds.DAILY_USERS_SQL),
    (traffic.traffic_against_usual, traffic.AGAINST_USUAL_SQL),
    (words.word_count, words.TOKEN_COUNTS_SQL),
    (words.running_word_count, words.RUNNING_TOKEN_COUNTS_SQL),
    (words.split_tokens, words.LINE_TOKENS_SQL),
    (words.word_tokens, words.WORD_POSITIONS_SQL),
    (words.normalized_word_count, words.WORD_COUNTS_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNTS_SQL),
    (words.window_top_words, words.HOURLY_TOP_WORDS_SQL),
    (words.trending_words, words.GROWING_WORDS_SQL),
    (words.words_per_source, words.SOURCE_STATS_SQL),
    (words.distinct_words_per_day, words.DAILY_VOCABULARY_SQL),
    (words.repeated_text_lines, words.REPEATED_LINES_SQL),
    (words.compacted_text_lines, words.ALL_TEXT_LINES_SQL),
    (traffic.signal_line_parse, traffic.SIGNAL_PARSE_SQL),
    (traffic.signal_line_quarantine, traffic.QUARANTINE_SQL),
    (traffic.late_rows_per_light, traffic.LATENESS_PER_LIGHT_SQL),
    (topics.topic_undecodable_values, topics.UNDECODABLE_SQL),
    (traffic.light_outage_report, traffic.OUTAGES_SQL),
    (sales.category_hourly_sales, sales.HOURLY_CATEGORY_SALES_SQL),
    (traffic.hot_key_report, traffic.HOT_KEYS_SQL),
    (traffic.signal_window_sum, traffic.ARRIVAL_WINDOW_TOTALS_SQL),
    (traffic.event_window_sum, traffic.CLOSED_WINDOW_TOTALS_SQL),
    (traffic.signal_watermarks, traffic.WATERMARKS_SQL),
    (traffic.traffic_counts, traffic.FIRINGS_SQL),
    (traffic.traffic_late_rows, traffic.LATE_ROWS_SQL),
    (traffic.labelled_traffic_output, traffic.LABELLED_OUTPUT_SQL),
    (traffic.sliding_signal_counts, traffic.SLIDING_TOTALS_SQL),
    (traffic.daily_top_lights, traffic.DAILY_TOP_LIGHTS_SQL),
    (traffic.signal_disorder_profile, traffic.DISORDER_PROFILE_SQL),
    (traffic.key_partitioning, traffic.SIGNAL_LAYOUT_ROWS_SQL),
    (traffic.rebalanced_signals, traffic.SIGNAL_LAYOUT_ROWS_SQL),
    (feeds.user_log_counts, feeds.ACTION_COUNTS_PER_MINUTE_SQL),
    (feeds.user_min_score, feeds.MIN_SCORE_PER_10S_SQL),
    (feeds.user_avg_amount_rounded, feeds.ROUNDED_MEAN_AMOUNT_PER_2MIN_SQL),
    (feeds.user_avg_amount, feeds.MEAN_AMOUNT_PER_10S_SQL),
    (feeds.user_sessions, feeds.ACTION_SESSIONS_SQL),
    (feeds.merged_numeric_feeds, feeds.NUMERIC_FEEDS_SQL),
    (feeds.co_mapped_user_feeds, feeds.CO_MAPPED_FEEDS_SQL),
    (feeds.feed_line_rejects, feeds.FEED_REJECTS_SQL),
    (sales.sales_day_top3, sales.DAY_TOP3_SQL),
    (sales.local_day_order_totals, sales.DAY_TOTALS_SQL),
    (sales.running_order_totals, sales.RUNNING_CATEGORY_TOTALS_SQL),
    (sales.largest_order_so_far, sales.LARGEST_SO_FAR_SQL),
    (sales.category_snapshots, sales.CATEGORY_SNAPSHOTS_SQL),
    (sales.sales_dashboard, sales.DASHBOARD_SQL),
    (keyed.key_totals, keyed.KEY_TOTALS_SQL),
    (keyed.running_value_sum, keyed.RUNNING_SUM_SQL),
    (keyed.running_value_max, keyed.RUNNING_MAX_SQL),
    (keyed.running_value_min, keyed.RUNNING_MIN_SQL),
    (keyed.increment_values, keyed.INCREMENTED_VALUES_SQL),
    (keyed.filter_values_above, keyed.VALUES_ABOVE_3_SQL),
    (keyed.count_window_average, keyed.PAIR_MEANS_SQL),
    (keyed.course_score_totals, keyed.COURSE_TOTALS_SQL),
    (keyed.best_score_so_far, keyed.BEST_SO_FAR_SQL),
    (keyed.worst_score_so_far, keyed.WORST_SO_FAR_SQL),
    (keyed.route_scores_by_course, keyed.ROUTED_SCORES_SQL),
    (keyed.route_partition_profile, keyed.ROUTE_PROFILE_SQL),
    (topics.topic_redelivery_dedup, topics.DEDUP_RECORDS_SQL),
    (topics.topic_line_decode, topics.DECODED_LINES_SQL),
    (topics.topic_word_count, topics.TOPIC_TOKEN_COUNTS_SQL),
    (topics.topic_partition_summary, topics.PARTITION_HEALTH_SQL),
    (students.students_by_age, students.AGE_PROFILE_SQL),
    (students.replicated_students, students.REPLICATED_STUDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)
