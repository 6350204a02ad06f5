"""Tests that every query with an exact result matches its reference SQL in rows, columns and types."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.parallel import run_cases_in_parallel
from tillstream.plans.ads import jobs as ads_jobs
from tillstream.plans.ads import reports as ads_reports
from tillstream.plans.ads import sql as ads_sql
from tillstream.plans.ingest import jobs as ingest_jobs
from tillstream.plans.ingest import loads as ingest_loads
from tillstream.plans.ingest import monitor as ingest_monitor
from tillstream.plans.ingest import sql as ingest_sql
from tillstream.plans.items import jobs as items_jobs
from tillstream.plans.items import reports as items_reports
from tillstream.plans.items import sql as items_sql
from tillstream.plans.live import jobs as live_jobs
from tillstream.plans.live import sql as live_sql
from tillstream.plans.logins import jobs as logins_jobs
from tillstream.plans.logins import reports as logins_reports
from tillstream.plans.logins import sql as logins_sql
from tillstream.plans.marketing import jobs as marketing_jobs
from tillstream.plans.marketing import reports as marketing_reports
from tillstream.plans.marketing import sql as marketing_sql
from tillstream.plans.orders import jobs as orders_jobs
from tillstream.plans.orders import reports as orders_reports
from tillstream.plans.orders import sql as orders_sql
from tillstream.plans.overview import jobs as overview_jobs
from tillstream.plans.overview import reports as overview_reports
from tillstream.plans.overview import sql as overview_sql
from tillstream.plans.overview import withdrawals as overview_withdrawals
from tillstream.plans.payments import jobs as payments_jobs
from tillstream.plans.payments import reports as payments_reports
from tillstream.plans.payments import sql as payments_sql
from tillstream.plans.quality import reports as quality_reports
from tillstream.plans.quality import sql as quality_sql
from tillstream.plans.shoppers import jobs as shoppers_jobs
from tillstream.plans.shoppers import profiles as shoppers_profiles
from tillstream.plans.shoppers import reports as shoppers_reports
from tillstream.plans.shoppers import sql as shoppers_sql
from tillstream.plans.traffic import jobs as traffic_jobs
from tillstream.plans.traffic import loads as traffic_loads
from tillstream.plans.traffic import reports as traffic_reports
from tillstream.plans.traffic import sql as traffic_sql
from tillstream.plans.web import alerts as web_alerts
from tillstream.plans.web import jobs as web_jobs
from tillstream.plans.web import reports as web_reports
from tillstream.plans.web import sql as web_sql

REFERENCE_SQL = {
    ads_jobs.ad_blacklist_warnings: ads_sql.BLACKLIST_WARNINGS,
    ads_jobs.ad_province_blacklist_job: ads_sql.PROVINCE_CLICKS,
    ads_jobs.ad_limit_by_arrival_day: ads_sql.ARRIVAL_DAY_WARNINGS,
    ads_reports.ad_clicks_within_limit: ads_sql.PASSED_CLICKS,
    ads_reports.ad_fraud_impact_by_city: ads_sql.BLOCKED_CLICKS_BY_CITY,
    ads_reports.ad_limit_evasion: ads_sql.ROLLING_DAY_OFFENDERS,
    ads_reports.ad_purchase_attribution: ads_sql.AD_CONVERSION,
    ads_reports.traffic_without_blacklist: ads_sql.CLEAN_TRAFFIC,
    ingest_jobs.behavior_topic_load: ingest_sql.PAYLOAD_COUNTS,
    ingest_jobs.topic_archive_resume: ingest_sql.SHARD_SUMMARY,
    ingest_jobs.behavior_dedup_stream: ingest_sql.DISTINCT_EVENTS,
    ingest_loads.feed_ingest: ingest_sql.FEED_LINES_WITH_STATUS,
    ingest_loads.access_log_ingest: ingest_sql.REQUEST_LINES_WITH_STATUS,
    ingest_monitor.feed_monitor_job: ingest_sql.FILE_METRICS,
    items_jobs.hot_items_job: items_sql.HOT_ITEMS,
    items_jobs.hot_categories_job: items_sql.HOT_CATEGORIES,
    items_jobs.topic_tail_from_latest: items_sql.HOT_ITEMS_FROM_LATEST,
    items_reports.item_view_counts_sliding: items_sql.SLIDING_VIEW_COUNTS,
    items_reports.hot_items_report: items_sql.HOT_ITEM_REPORTS,
    items_reports.hot_item_streaks: items_sql.HOT_ITEM_STREAKS,
    items_reports.item_mean_event_time: items_sql.MEAN_VIEW_TIMES,
    items_reports.top_items_per_category: items_sql.TOP_ITEMS_PER_CATEGORY,
    items_reports.trending_items: items_sql.TRENDING_ITEMS,
    live_jobs.traffic_closed_hours_live: live_sql.HOURLY_TRAFFIC,
    live_jobs.login_fail_live: live_sql.FAIL_PAIRS_WITHOUT_MESSAGE,
    live_jobs.order_timeout_live: orders_sql.CREATE_THEN_PAY,
    logins_jobs.login_fail_pairs_job: logins_sql.FAIL_PAIRS,
    logins_jobs.login_fail_pattern_job: logins_sql.ON_TIME_FAIL_PAIRS,
    logins_jobs.login_fail_timer_job: logins_sql.FAIL_GROUPS,
    logins_jobs.login_ip_spraying_stream: logins_sql.SPRAYING_ADDRESSES,
    logins_reports.login_fail_incidents: logins_sql.FAIL_INCIDENTS,
    logins_reports.login_takeover_alerts: logins_sql.TAKEOVERS,
    logins_reports.login_fail_rings: logins_sql.FAIL_RINGS,
    marketing_jobs.marketing_by_channel_job: marketing_sql.PROMOTIONS_BY_CHANNEL,
    marketing_jobs.marketing_total_job: marketing_sql.PROMOTION_TOTALS,
    marketing_reports.marketing_rollup: marketing_sql.PROMOTION_ROLLUP,
    marketing_reports.channel_conversion: marketing_sql.CHANNEL_CONVERSION,
    marketing_reports.install_attribution: marketing_sql.INSTALL_ATTRIBUTION,
    orders_jobs.order_timeout_pattern_job: orders_sql.CREATE_THEN_PAY,
    orders_jobs.order_timeout_deferred_job: orders_sql.DEADLINE_OUTCOMES,
    orders_jobs.order_pay_match_job: orders_sql.ORDER_OUTCOMES,
    orders_jobs.order_state_upsert: orders_sql.ORDER_STATES,
    orders_jobs.order_timeout_rate_hourly: orders_sql.HOURLY_TIMEOUT_RATE,
    orders_reports.open_orders_by_minute: orders_sql.OPEN_ORDERS,
    overview_jobs.alert_feed_stream: overview_sql.ALERTS,
    overview_reports.shop_overview_hourly: overview_sql.HOURLY_OVERVIEW,
    overview_reports.user_risk_daily: overview_sql.DAILY_USER_RISK,
    overview_withdrawals.alert_withdrawals: overview_sql.WITHDRAWN_ALERTS,
    payments_jobs.tx_interval_join_job: payments_sql.MATCHING_PAIRS,
    payments_jobs.tx_reconcile_job: payments_sql.RECONCILIATION,
    payments_reports.unmatched_tx_reasons: payments_sql.UNMATCHED_REASONS,
    payments_reports.pay_channel_settlement_daily: payments_sql.CHANNEL_SETTLEMENT,
    payments_reports.order_to_receipt_audit: payments_sql.ORDER_AUDIT,
    payments_reports.reconcile_feed_progress: payments_sql.FEED_PROGRESS,
    payments_reports.duplicate_payments: payments_sql.DUPLICATE_PAYMENTS,
    quality_reports.late_rows_audit: quality_sql.LATE_ROWS,
    quality_reports.watermark_losses: quality_sql.WATERMARK_LOSSES,
    quality_reports.log_silences: quality_sql.LOG_SILENCES,
    quality_reports.log_quality_report: quality_sql.LOG_QUALITY,
    shoppers_jobs.cart_abandonment_stream: shoppers_sql.CART_OUTCOMES,
    shoppers_profiles.shopper_profiles_job: shoppers_sql.PROFILES,
    shoppers_reports.direct_buys_strict_sequence: shoppers_sql.DIRECT_BUYS,
    shoppers_reports.purchase_funnel: shoppers_sql.PURCHASE_FUNNEL,
    shoppers_reports.items_bought_together: shoppers_sql.BOUGHT_TOGETHER,
    traffic_jobs.page_views_job: traffic_sql.HOURLY_PAGE_VIEWS,
    traffic_jobs.unique_visitors_job: traffic_sql.HOURLY_VISITORS,
    traffic_jobs.user_sessions_stream: traffic_sql.SESSIONS,
    traffic_loads.hourly_traffic_merge: traffic_sql.MERGED_HOURLY_TRAFFIC,
    traffic_reports.running_unique_visitors: traffic_sql.RUNNING_VISITORS,
    traffic_reports.sliding_unique_visitors: traffic_sql.SLIDING_VISITORS,
    traffic_reports.uv_additive_hash: traffic_sql.ADDITIVE_HASH_LOSS,
    traffic_reports.uv_exact_rollup: traffic_sql.VISITOR_ROLLUP,
    traffic_reports.visits_daily: traffic_sql.DAILY_VISITS,
    traffic_reports.visitor_retention: traffic_sql.VISITOR_RETENTION,
    web_alerts.server_error_alerts_job: web_sql.SERVER_ERROR_ALERTS,
    web_jobs.hot_urls_job: web_sql.HOT_URLS,
    web_reports.hot_paths_topn: web_sql.HOT_PATHS,
    web_reports.url_window_late_updates: web_sql.LATE_URL_HITS,
    web_reports.access_traffic_by_section: web_sql.SECTION_TRAFFIC,
    web_reports.page_rank_by_referrer: web_sql.PAGE_RANKS,
}


@pytest.fixture(scope="module")
def compared(request, spark, sample_dir, awkward_dir):
    def compare(query, tables):
        data_dir = {"sample": sample_dir, "awkward": awkward_dir}[tables]
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    yield from run_cases_in_parallel(request, compare)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(compared, query, tables):
    compared(query=query, tables=tables)
