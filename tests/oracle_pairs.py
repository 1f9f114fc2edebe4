"""Jobs paired with the DuckDB statements that state their results."""

from __future__ import annotations

from tallyflow.plans import (
    ads,
    campaigns,
    logs,
    people,
    purchases,
    ratings,
    search,
    stations,
    transactions,
)

# (job, SQL of its expected result, whether row order is part of the result)
PAIRS = [
    (people.age_flag_job, people.AGE_FLAGS_SQL, False),
    (people.mean_connections_job, people.INTEGER_MEAN_CONNECTIONS_SQL, True),
    (purchases.customer_spend_job, purchases.CUSTOMER_TOTALS_SQL, True),
    (purchases.high_value_customers_job, purchases.TRUNCATED_TOTALS_ABOVE_500_SQL, False),
    (purchases.top_customers_job, purchases.TEN_BIGGEST_SPENDERS_SQL, True),
    (stations.station_minimum_job, stations.LOWEST_TMIN_PER_STATION_SQL, True),
    (stations.station_maximum_job, stations.HIGHEST_TMAX_PER_STATION_SQL, True),
    (ratings.genre_rating_summary_job, ratings.GENRE_COUNT_MEAN_SQL, False),
    (ratings.rating_histogram_job, ratings.RATING_VALUE_COUNTS_SQL, False),
    (ratings.top_rated_job, ratings.POPULAR_HIGHLY_RATED_TITLES_SQL, False),
    (ratings.top_rated_scaled_job, ratings.OFTEN_AND_HIGHLY_RATED_TITLES_SQL, False),
    (transactions.weekly_country_running_spend_job, transactions.WEEKLY_COUNTRY_TOTALS_SQL, False),
    (ratings.item_rating_summary_job, ratings.ITEM_COUNT_MEAN_TITLE_SQL, False),
    (search.relayout_job, search.FEED_ROWS_SQL, False),
    (search.word_frequency_job, search.LOWERCASED_TOKEN_COUNTS_SQL, True),
    (search.search_term_frequency_job, search.LOWERCASED_TOKEN_COUNTS_SQL, True),
    (search.new_search_terms_job, search.FIRST_ARRIVAL_PER_WORD_SQL, False),
    (search.empty_line_count_job, search.EMPTY_LINES_SQL, False),
    (search.search_tokens_job, search.TOKEN_POSITIONS_SQL, False),
    (search.batch_word_count_job, search.FIVE_SECOND_BATCH_COUNTS_SQL, False),
    (search.running_word_totals_job, search.CASED_TOKEN_TOTALS_SQL, False),
    (search.running_word_updates_job, search.ALL_PIECE_COUNTS_SQL, False),
    (search.sliding_word_count_job, search.WORD_WINDOW_COUNTS_SQL, False),
    (search.sliding_prefix_count_job, search.PREFIX_WINDOW_COUNTS_FILLED_SQL, False),
    (search.sliding_sum_job, search.NUMBER_WINDOW_SUMS_SQL, False),
    (search.sliding_sum_filled_job, search.NUMBER_WINDOW_SUMS_FILLED_SQL, False),
    (search.sliding_value_count_job, search.LINE_VALUE_WINDOW_COUNTS_SQL, False),
    (search.sliding_line_count_job, search.LINE_WINDOW_COUNTS_FILLED_SQL, False),
    (search.sliding_top_words_job, search.HOURLY_TOP_WORDS_SQL, False),
    (campaigns.campaign_rows_job, campaigns.GOOD_CAMPAIGN_ROWS_SQL, False),
    (campaigns.keyword_cost_job, campaigns.LOWERCASED_KEYWORD_COSTS_SQL, True),
    (campaigns.keyword_cost_cased_job, campaigns.CASED_KEYWORD_COSTS_SQL, True),
    (logs.log_group_sizes_job, logs.COMMA_LOG_KEY_COUNTS_SQL, False),
    (logs.log_level_counts_job, logs.LEVEL_PREFIX_COUNTS_SQL, False),
    (logs.log_level_hourly_job, logs.HOURLY_LEVEL_COUNTS_SQL, False),
    (transactions.decode_transactions_job, transactions.DECODED_TRANSACTIONS_SQL, False),
    (transactions.delayed_transactions_job, transactions.DELAYED_OVER_30_MINUTES_SQL, False),
    (transactions.sliding_invoice_backfill_job, transactions.SLIDING_INVOICE_SUMS_SQL, False),
    (transactions.tumbling_invoice_total_job, transactions.TUMBLING_INVOICE_SUMS_SQL, False),
    (transactions.member_spend_job, transactions.MEMBER_TOTALS_SQL, False),
    (transactions.enrich_transactions_job, transactions.TRANSACTIONS_WITH_CARDS_SQL, False),
    (transactions.enrich_transactions_inner_job, transactions.TRANSACTIONS_OF_KNOWN_CARDS_SQL, False),
    (transactions.running_card_spend_job, transactions.CARD_TOTALS_SQL, False),
    (transactions.spend_by_country_window_job, transactions.COUNTRY_WINDOW_TOTALS_SQL, False),
    (ads.decode_ad_feed_job, ads.DECODED_AD_MESSAGES_SQL, False),
    (ads.attribution_backfill_job, ads.IMPRESSIONS_WITH_CLICKS_SQL, False),
    (ads.campaign_click_through_job, ads.CAMPAIGN_CLICK_RATES_SQL, False),
    (ads.impressions_per_campaign_window_job, ads.CAMPAIGN_WINDOW_IMPRESSIONS_SQL, False),
    (transactions.unusual_card_amounts_job, transactions.AMOUNTS_ABOVE_EARLIER_ONES_SQL, False),
]
