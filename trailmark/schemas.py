"""Declared schemas of every table the engine reads or writes.

Input tables are always read with these schemas, never inferred.  Stored
tables evolve only by adding columns; ``COLUMN_DEFAULTS`` gives the value a
column takes in files written before it existed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.DateType()



def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")

PAGE_HITS = struct(
    ("hit_id", L), ("ts_ms", L), ("url", S), ("host", S), ("cookie", S),
    ("issued_cookie", S), ("ip", S), ("user_agent", S), ("referrer", S),
)

TRACKER_REQUESTS = struct(
    ("request_id", L), ("received_ms", L), ("connecting_ip", S), ("forwarded_for", S),
    ("user_agent", S), ("cookie", S), ("body", S),
)

# The JSON body of a conversion request.  Every leaf is read as text so that a
# number in a text field, or a quoted number in event_time, never marks the
# whole record corrupt; typed values are derived with try_cast afterwards.
TRACKER_BODY = struct(
    ("event_name", S), ("event_id", S), ("event_time", S), ("event_source_url", S),
    ("consent_status", S),
    ("user_data", struct(
        ("em", S), ("fn", S), ("ln", S), ("ph", S), ("external_id", S),
        ("fbp", S), ("fbc", S), ("ga_client_id", S),
    )),
)

DELIVERY_RECEIPTS = struct(
    ("request_id", L), ("destination", S), ("status_code", I), ("response_body", S), ("error", S),
)

PURCHASE_LOG = struct(
    ("id", L), ("trk", S), ("event_id", S), ("event_time", L), ("raw_email", S), ("raw_name", S),
    ("raw_phone", S), ("hashed_em", S), ("hashed_fn", S), ("hashed_ln", S), ("hashed_ph", S),
    ("hashed_external_id", S), ("client_ip_address", S), ("client_user_agent", S), ("fbp", S),
    ("fbc", S), ("value", D), ("currency", S), ("transaction_id", S), ("event_source_url", S),
    ("action_source", S), ("meta_status_code", I), ("meta_response_ok", I),
    ("meta_response_body", S), ("ga4_status_code", I), ("ga4_response_ok", I), ("gclid", S),
    ("gbraid", S), ("wbraid", S), ("utm_source", S), ("utm_medium", S), ("utm_campaign", S),
    ("utm_content", S), ("utm_term", S), ("created_at", L), ("product_id", S),
    ("product_name", S), ("encharge_status_code", I), ("encharge_response_ok", I),
    ("encharge_response_body", S), ("manychat_status_code", I), ("manychat_response_ok", I),
    ("manychat_response_body", S), ("google_ads_status_code", I), ("google_ads_response_ok", I),
    ("google_ads_response_body", S), ("meta_payload_sent", S), ("ga4_payload_sent", S),
    ("google_ads_payload_sent", S), ("ga4_response_body", S),
)

PURCHASE_ITEMS = struct(
    ("id", L), ("purchase_id", L), ("transaction_id", S), ("product_id", S), ("product_name", S),
    ("value", D), ("currency", S), ("created_at", L), ("utm_source", S), ("utm_medium", S),
    ("utm_campaign", S), ("utm_content", S), ("utm_term", S),
)

CRM_LEADS = struct(
    ("lead_id", L), ("first_seen_at", L), ("deleted_at", L), ("stage", S), ("quote_value", D),
    ("sale_value", D), ("product_interest", S), ("environment_type", S), ("property_type", S),
    ("loss_reason", S), ("uf", S), ("city", S), ("origin", S), ("web_ref", S),
)

AD_SPEND = struct(
    ("platform", S), ("date", DT), ("campaign_id", S), ("campaign_name", S), ("ad_id", S),
    ("ad_name", S), ("spend_cents", L), ("currency", S), ("impressions", L), ("clicks", L),
    ("synced_at", L),
)
AD_SPEND_COLUMNS = tuple(f.name for f in AD_SPEND.fields)

KEYWORD_STATS = struct(
    ("date", DT), ("campaign_id", S), ("campaign_name", S), ("ad_group_id", S), ("keyword", S),
    ("match_type", S), ("clicks", L), ("impressions", L), ("cost_cents", L), ("conversions", D),
    ("synced_at", L),
)
KEYWORD_STATS_COLUMNS = tuple(f.name for f in KEYWORD_STATS.fields)

META_RECORD = struct(
    ("date_start", S), ("date_stop", S), ("campaign_id", S), ("campaign_name", S), ("spend", S),
    ("impressions", S), ("clicks", S), ("account_currency", S),
)
META_INSIGHT_PAGES = struct(
    ("sync_run_id", L), ("page_no", I), ("fetched_at", L), ("date_from", S), ("date_to", S),
    ("data", T.ArrayType(META_RECORD)), ("paging", struct(("next", S))),
)

GOOGLE_RESULT = struct(
    ("campaign", struct(("id", S), ("name", S))),
    ("segments", struct(("date", S))),
    ("adGroup", struct(("id", S))),
    ("adGroupCriterion", struct(("status", S), ("keyword", struct(("text", S), ("matchType", S))))),
    ("metrics", struct(("costMicros", S), ("impressions", S), ("clicks", S), ("conversions", D))),
)
GOOGLE_ADS_RESULTS = struct(
    ("sync_run_id", L), ("query_kind", S), ("chunk_no", I), ("fetched_at", L), ("date_from", S),
    ("date_to", S), ("results", T.ArrayType(GOOGLE_RESULT)),
)

SYNC_LOG = struct(
    ("id", L), ("platform", S), ("status", S), ("rows_upserted", L), ("date_from", DT),
    ("date_to", DT), ("error_message", S), ("duration_ms", L), ("run_at", L),
)

SESSIONS = struct(
    ("session_id", S), ("external_id", S), ("fbclid", S), ("gclid", S), ("msclkid", S),
    ("fbc", S), ("fbp", S), ("ip_address", S), ("user_agent", S), ("referrer", S),
    ("landing_url", S), ("created_at", L), ("updated_at", L), ("utm_source", S),
    ("utm_medium", S), ("utm_campaign", S), ("utm_content", S), ("utm_term", S),
)
SESSION_COLUMNS = tuple(f.name for f in SESSIONS.fields)

EVENT_LOG = struct(
    ("id", L), ("session_id", S), ("event_name", S), ("event_id", S), ("timestamp", L),
    ("browser", S), ("browser_version", S), ("os", S), ("is_mobile", I),
    ("pixel_was_blocked", I), ("fbp_source", S), ("fbc_source", S), ("fbclid_source", S),
    ("ga_cookie_present", I), ("ga_client_id_fallback", I), ("itp_cookie_extended", I),
    ("is_bot", I), ("bot_reason", S), ("consent_status", S), ("sent_to_meta", I),
    ("meta_status_code", I), ("meta_response_ok", I), ("meta_response_body", S),
    ("sent_to_ga4", I), ("ga4_status_code", I), ("ga4_response_ok", I),
    ("ga4_response_body", S), ("has_email", I), ("has_phone", I), ("has_name", I),
    ("raw_email", S),
)
EVENT_LOG_COLUMNS = tuple(f.name for f in EVENT_LOG.fields)

OUTBOX = struct(("request_id", L), ("destination", S), ("skip_reason", S), ("payload", S))

REJECTED_REQUESTS = struct(
    ("request_id", L), ("received_ms", L), ("reject_reason", S), ("body", S), ("user_agent", S), ("cookie", S),
)

# Columns added to stored tables after their first version, with the value
# older files imply for them.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "purchase_log": {
        "action_source": "website", "meta_response_ok": 0, "ga4_response_ok": 0,
        "encharge_response_ok": 0, "manychat_response_ok": 0, "google_ads_response_ok": 0,
    },
    "event_log": {
        "is_mobile": 0, "pixel_was_blocked": 0, "ga_cookie_present": 0, "ga_client_id_fallback": 0,
        "itp_cookie_extended": 0, "is_bot": 0, "sent_to_meta": 0, "meta_response_ok": 0,
        "sent_to_ga4": 0, "ga4_response_ok": 0, "has_email": 0, "has_phone": 0, "has_name": 0,
        "meta_response_body": "", "raw_email": "", "meta_status_code": 0, "ga4_status_code": 0,
    },
    "ad_spend": {"currency": "BRL", "impressions": 0, "clicks": 0},
    "keyword_stats": {
        "campaign_id": "", "ad_group_id": "", "match_type": "", "clicks": 0, "impressions": 0,
        "cost_cents": 0, "conversions": 0.0,
    },
    "sync_log": {"rows_upserted": 0},
}

CRM_STAGE_CHANGES = struct(("change_id", L), ("lead_id", L), ("stage", S), ("changed_at", L))

CAMPAIGN_TAGS = struct(("platform", S), ("campaign_id", S), ("utm_campaign", S))

TABLES: dict[str, T.StructType] = {
    "crm_stage_changes": CRM_STAGE_CHANGES,
    "campaign_tags": CAMPAIGN_TAGS,
    "page_hits": PAGE_HITS,
    "tracker_requests": TRACKER_REQUESTS,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "purchase_log": PURCHASE_LOG,
    "purchase_items": PURCHASE_ITEMS,
    "crm_leads": CRM_LEADS,
    "ad_spend": AD_SPEND,
    "keyword_stats": KEYWORD_STATS,
    "meta_insight_pages": META_INSIGHT_PAGES,
    "google_ads_results": GOOGLE_ADS_RESULTS,
    "sync_log": SYNC_LOG,
    "sessions": SESSIONS,
    "event_log": EVENT_LOG,
}
