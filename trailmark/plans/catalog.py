"""Every report and job by name, for the command line and for tests."""

from __future__ import annotations

from trailmark.plans import ads, conversions, crm, health, journeys, revenue, spend, traffic
from trailmark.streaming import jobs as streams

REPORTS = {
    "meta_spend_rows": spend.meta_spend_rows_query,
    "google_spend_rows": spend.google_spend_rows_query,
    "google_keyword_rows": spend.google_keyword_rows_query,
    "ad_spend_upsert": spend.ad_spend_upsert_query,
    "keyword_stats_upsert": spend.keyword_stats_upsert_query,
    "sync_audit_rows": spend.sync_audit_rows_query,
    "spend_sync_stream": streams.spend_sync_stream_query,
    "spend_restatement_changes": spend.spend_restatement_changes_query,
    "meta_spend_sync": spend.meta_spend_sync_query,
    "google_ads_sync": spend.google_ads_sync_query,
    "sync_health_daily": health.sync_health_daily_query,
    "last_successful_sync": health.last_successful_sync_query,
    "spend_by_platform": ads.spend_by_platform_query,
    "spend_daily": ads.spend_daily_query,
    "top_ads": ads.top_ads_query,
    "top_keywords": ads.top_keywords_query,
    "overview_kpis": ads.overview_kpis_query,
    "daily_performance": ads.daily_performance_query,
    "channel_cost_per_lead": ads.channel_cost_per_lead_query,
    "report_document": ads.report_document_query,
    "crm_funnel": crm.crm_funnel_query,
    "crm_deal_value": crm.crm_deal_value_query,
    "crm_by_product": crm.crm_by_product_query,
    "crm_by_environment": crm.crm_by_environment_query,
    "crm_by_property": crm.crm_by_property_query,
    "crm_loss_reasons": crm.crm_loss_reasons_query,
    "crm_by_state": crm.crm_by_state_query,
    "crm_top_cities": crm.crm_top_cities_query,
    "crm_totals": crm.crm_totals_query,
    "crm_daily_leads": crm.crm_daily_leads_query,
    "lead_attribution": crm.lead_attribution_query,
    "leads_by_origin": crm.leads_by_origin_query,
    "revenue_by_origin": crm.revenue_by_origin_query,
    "attribution_coverage": crm.attribution_coverage_query,
    "lead_to_sale_by_origin": crm.lead_to_sale_by_origin_query,
    "revenue_rollup": crm.revenue_rollup_query,
    "origin_revenue_table": crm.origin_revenue_table_query,
    "stage_distribution": crm.stage_distribution_query,
    "segment_distribution": crm.segment_distribution_query,
    "funnel_stage_times": crm.funnel_stage_times_query,
    "lead_reconciliation": traffic.lead_reconciliation_query,
    "period_comparison": ads.period_comparison_query,
    "funnel_history": crm.funnel_history_query,
    "campaign_cost_per_lead": traffic.campaign_cost_per_lead_query,
    "visits_from_page_hits": traffic.visits_from_page_hits_query,
    "data_driven_attribution": journeys.data_driven_attribution_query,
    "purchase_journeys": journeys.purchase_journeys_query,
    "won_lead_conversions": journeys.won_lead_conversions_query,
    "undelivered_conversions": conversions.undelivered_conversions_query,
    "spend_range_sync": spend.spend_range_sync_query,
    "monthly_reports": ads.monthly_reports_query,
    "state_distribution": crm.state_distribution_query,
    "hit_enrichment": traffic.hit_enrichment_query,
    "cookie_values": traffic.cookie_values_query,
    "visitor_ids": traffic.visitor_ids_query,
    "meta_cookie_ids": traffic.meta_cookie_ids_query,
    "session_channel": traffic.session_channel_query,
    "sessions_from_page_hits": traffic.sessions_from_page_hits_query,
    "merge_sessions_increment": traffic.merge_sessions_increment_query,
    "approx_daily_visitors": traffic.approx_daily_visitors_query,
    "hit_bot_share_daily": traffic.hit_bot_share_daily_query,
    "web_traffic_counts": traffic.web_traffic_counts_query,
    "visitor_identity_clusters": traffic.visitor_identity_clusters_query,
    "channel_conversion_rates": traffic.channel_conversion_rates_query,
    "lead_channel_drift": traffic.lead_channel_drift_query,
    "campaign_conversion": traffic.campaign_conversion_query,
    "session_touch_paths": traffic.session_touch_paths_query,
    "sessions_stream": streams.sessions_stream_query,
    "tracker_request_parse": conversions.tracker_request_parse_query,
    "bot_flags": conversions.bot_flags_query,
    "device_classes": conversions.device_classes_query,
    "session_asof_enrichment": conversions.session_asof_enrichment_query,
    "meta_id_resolution": conversions.meta_id_resolution_query,
    "ga_id_resolution": conversions.ga_id_resolution_query,
    "contact_match_keys": conversions.contact_match_keys_query,
    "conversion_event_log": conversions.conversion_event_log_query,
    "conversion_outbox": conversions.conversion_outbox_query,
    "event_log_with_receipts": conversions.event_log_with_receipts_query,
    "conversions_stream": streams.conversions_stream_query,
    "receipts_stream": streams.receipts_stream_query,
    "lead_feed": health.lead_feed_query,
    "leads_by_source": health.leads_by_source_query,
    "event_feed": health.event_feed_query,
    "lead_delivery_summary": health.lead_delivery_summary_query,
    "recovery_stats": health.recovery_stats_query,
    "browser_breakdown": health.browser_breakdown_query,
    "repeated_event_ids": health.repeated_event_ids_query,
    "delivery_outcomes_daily": health.delivery_outcomes_daily_query,
    "purchase_log_dedup": revenue.purchase_log_dedup_query,
    "revenue_totals": revenue.revenue_totals_query,
    "revenue_daily": revenue.revenue_daily_query,
    "product_ranking": revenue.product_ranking_query,
    "product_daily": revenue.product_daily_query,
    "utm_breakdown": revenue.utm_breakdown_query,
    "purchase_attribution": revenue.purchase_attribution_query,
    "meta_efficiency": revenue.meta_efficiency_query,
    "purchase_signal_coverage": revenue.purchase_signal_coverage_query,
    "purchase_feed": revenue.purchase_feed_query,
    "purchase_delivery_summary": revenue.purchase_delivery_summary_query,
}
