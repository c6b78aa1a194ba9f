"""Conversion events: identity resolution, match keys, bot and device
classes, the event log, the delivery outbox and delivery receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, SiteConfig
from trailmark.functions import agents, contacts, identity
from trailmark.functions.cookies import cookie_pairs, cookie_value
from trailmark.functions.text import flag, or_empty, present
from trailmark.operators import sessions as S
from trailmark.schemas import EVENT_LOG_COLUMNS

DESTINATIONS = ("meta", "ga4")
PAGE_VIEW_NAMES = ("pageview", "page_view")


def _first_valid(*cols: Column) -> Column:
    expr = None
    for c in cols:
        cond = identity.valid_fb_cookie(c)
        expr = F.when(cond, c) if expr is None else expr.when(cond, c)
    return expr.otherwise(F.lit(""))


def _first_present(*cols: Column) -> Column:
    expr = None
    for c in cols:
        expr = F.when(present(c), c) if expr is None else expr.when(present(c), c)
    return expr.otherwise(F.lit(""))


# What a visitor's session adds to a request.
SESSION_IDS = ("fbp", "fbc", "fbclid", "external_id")


def request_session_ids(parsed: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add the request's cookie pairs (``pairs``) and visitor ``session_id`` ('' without cookie).
    Requests stored with them are returned as they are."""
    if {"pairs", "session_id"} <= set(parsed.columns):
        return parsed
    df = parsed.withColumn("pairs", cookie_pairs(F.col("cookie")))
    return df.withColumn("session_id", or_empty(cookie_value(F.col("pairs"), site.session_cookie)))


def enrich_conversions(
    parsed: DataFrame,
    hit_rows: DataFrame,
    states: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
    bucket_ms: int = 3_600_000,
    click_ids: bool = True,
) -> DataFrame:
    """Every request whose body is a JSON object, with all derived columns.

    ``parsed`` comes from :func:`trailmark.sources.tracker.parse_tracker_requests`,
    ``hit_rows`` from :func:`trailmark.operators.hits.tracked_hits` and
    ``states`` from :func:`trailmark.operators.sessions.fold_sessions` or ``first_hits``.
    The session a request sees is the one as it stood at its arrival.

    Without ``click_ids`` the session's click ids aren't looked up, which takes a
    scan of its hits; ``r_fbc`` and the sources of click ids then lack them.
    """
    df = request_session_ids(parsed.filter(F.col("is_object")), site)
    at = S.session_at_arrival(hit_rows, states, df.select("request_id", "session_id", "received_ms"),
                              ("fbc", "fbclid") if click_ids else (), bucket_ms)
    at = at.select("request_id", *((F.col(c) if c in at.columns else F.lit(None).cast("string")).alias(f"session_{c}") for c in SESSION_IDS))
    return _with_derived_columns(df.join(at, "request_id", "left"), site)


def enrich_requests(parsed: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """The columns of :func:`enrich_conversions` as far as requests alone tell.

    It reads no hits.  Right are all columns on analytics ids, contacts,
    browsers and bots, ``pixel_was_blocked`` and ``itp_cookie_extended``; the
    resolved Meta ids and their sources lack what only the session knows.
    """
    df = request_session_ids(parsed.filter(F.col("is_object")), site)
    return _with_derived_columns(df.withColumns({f"session_{c}": F.lit(None).cast("string") for c in SESSION_IDS}), site)


def _with_derived_columns(df: DataFrame, site: SiteConfig) -> DataFrame:
    p = F.col("pairs")

    def ud(field: str) -> Column:
        return F.col(f"b.user_data.{field}")

    cookie_fbp, cookie_fbc = cookie_value(p, "_fbp"), cookie_value(p, "_fbc")
    cookie_eid, cookie_ga = cookie_value(p, site.external_id_cookie), cookie_value(p, "_ga")
    s_fbp, s_fbc = F.col("session_fbp"), F.col("session_fbc")
    s_fbclid, s_eid = F.col("session_fbclid"), F.col("session_external_id")

    resolved = {
        "r_fbp": _first_valid(ud("fbp"), cookie_fbp, s_fbp),
        "r_fbc": _first_valid(s_fbc, cookie_fbc, ud("fbc")),
        "r_external_id": _first_present(ud("external_id"), cookie_eid, s_eid),
        "fbp_source": F.when(present(ud("fbp")), "pixel_js").when(present(cookie_fbp), "middleware_http")
        .when(present(s_fbp), "tracker_http").otherwise("none"),
        "fbc_source": F.when(present(s_fbc) | present(cookie_fbc), "middleware_http")
        .when(present(ud("fbc")), "pixel_js").otherwise("none"),
        "fbclid_source": F.when(present(s_fbclid), "server_middleware")
        .when(present(ud("fbc")), "client_url").otherwise("none"),
        "pixel_was_blocked": flag(~present(ud("fbp")) & ~present(ud("fbc"))),
        "cookie_ga": cookie_ga,
        "ga_session_cookie": identity.ga_session_id_from_cookies(p),
    }
    df = df.withColumns(resolved)
    df = df.withColumn("itp_cookie_extended", flag(F.col("fbp_source") == F.lit("middleware_http")))

    ga_cookie_id = identity.ga_client_id_from_cookie(F.col("cookie_ga"))
    generated = F.concat(F.col("received_ms").cast("string"), F.lit("."),
                         F.pmod(F.xxhash64(F.col("request_id")), F.lit(1_000_000_000)).cast("string"))
    df = df.withColumns({
        "ga_client_id": F.when(ga_cookie_id != F.lit(""), ga_cookie_id)
        .when(present(ud("ga_client_id")), ud("ga_client_id")).otherwise(generated),
        "ga_client_id_fallback": flag((ga_cookie_id == F.lit("")) & ~present(ud("ga_client_id"))),
        "ga_session_id": F.coalesce(F.col("ga_session_cookie"), F.col("b.event_time").try_cast("bigint").cast("string"),
                                    F.col("b.event_time"), F.lit("")),
        "ga_cookie_present": flag(present(F.col("cookie_ga"))),
    })

    phone = contacts.normalize_phone(ud("ph"), site.calling_code)
    df = df.withColumns({
        "phone": phone,
        "hashed_em": contacts.match_key(ud("em")),
        "hashed_fn": contacts.match_key(contacts.normalize_name(ud("fn"))),
        "hashed_ln": contacts.match_key(contacts.normalize_name(ud("ln"))),
        "hashed_ph": contacts.match_key(phone),
        "hashed_external_id": contacts.match_key(F.col("r_external_id")),
    })
    df = df.withColumns({
        "has_email": flag(F.col("hashed_em") != F.lit("")),
        "has_phone": flag(F.col("hashed_ph") != F.lit("")),
        "has_name": flag((F.col("hashed_fn") != F.lit("")) | (F.col("hashed_ln") != F.lit(""))),
    })

    reason = agents.bot_reason(F.col("user_agent"))
    browser, version = agents.browser_and_version(F.col("user_agent"))
    df = df.withColumns({
        "bot_reason": reason,
        "browser": browser,
        "browser_version": version,
        "os": agents.operating_system(F.col("user_agent")),
        "is_mobile": agents.is_mobile(F.col("user_agent")),
    })
    return df.withColumn("is_bot", agents.is_bot(F.col("bot_reason")))


def bot_flags(requests: DataFrame) -> DataFrame:
    """``request_id, is_bot, bot_reason`` for every request."""
    reason = agents.bot_reason(F.col("user_agent"))
    return requests.select("request_id", agents.is_bot(reason).alias("is_bot"), reason.alias("bot_reason"))


def device_classes(requests: DataFrame) -> DataFrame:
    """``request_id, browser, browser_version, os, is_mobile`` for every request."""
    browser, version = agents.browser_and_version(F.col("user_agent"))
    return requests.select(
        "request_id", browser.alias("browser"), version.alias("browser_version"),
        agents.operating_system(F.col("user_agent")).alias("os"), agents.is_mobile(F.col("user_agent")).alias("is_mobile"),
    )


def accepted(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("accepted"))


def meta_id_resolution(enriched: DataFrame) -> DataFrame:
    return accepted(enriched).select(
        "request_id", F.col("r_fbp").alias("fbp"), F.col("r_fbc").alias("fbc"),
        F.col("r_external_id").alias("external_id"), "fbp_source", "fbc_source", "fbclid_source",
        "pixel_was_blocked", "itp_cookie_extended",
    )


def ga_id_resolution(enriched: DataFrame) -> DataFrame:
    return accepted(enriched).select(
        "request_id", "ga_client_id", "ga_session_id", "ga_cookie_present", "ga_client_id_fallback")


def contact_match_keys(enriched: DataFrame) -> DataFrame:
    return accepted(enriched).select(
        "request_id", "phone", "hashed_em", "hashed_fn", "hashed_ln", "hashed_ph", "hashed_external_id",
        "has_email", "has_phone", "has_name",
    )


def session_asof(enriched: DataFrame) -> DataFrame:
    return accepted(enriched).select(
        "request_id", "session_id", "session_fbp", "session_external_id", "session_fbc", "session_fbclid")


def is_page_view(name: Column) -> Column:
    return F.lower(F.coalesce(name, F.lit(""))).isin(*PAGE_VIEW_NAMES)


def event_log_rows(enriched: DataFrame) -> DataFrame:
    """``event_log`` rows: accepted requests except page views, bots kept.

    Delivery columns start as *pending* (sent unless a bot, no status yet);
    receipts are folded in later by :func:`apply_receipts`.
    """
    df = accepted(enriched).filter(~is_page_view(F.col("event_name")))
    sent = (F.lit(1) - F.col("is_bot")).cast("int")
    cols = {
        "id": F.col("request_id"),
        "timestamp": F.col("event_time"),
        "consent_status": F.when(present(F.col("b.consent_status")), F.col("b.consent_status")).otherwise("unknown"),
        "sent_to_meta": sent, "meta_status_code": F.lit(0), "meta_response_ok": F.lit(0),
        "meta_response_body": F.lit(""),
        "sent_to_ga4": sent, "ga4_status_code": F.lit(0), "ga4_response_ok": F.lit(0),
        "ga4_response_body": F.lit(""),
        "raw_email": or_empty(F.col("b.user_data.em")),
    }
    df = df.withColumns(cols)
    return df.select(*(F.col(c).cast(t) if c in cols else F.col(c) for c, t in _EVENT_LOG_TYPES))


_EVENT_LOG_TYPES = [
    (c, "int" if c in {"is_mobile", "pixel_was_blocked", "ga_cookie_present", "ga_client_id_fallback",
                       "itp_cookie_extended", "is_bot", "sent_to_meta", "meta_status_code", "meta_response_ok",
                       "sent_to_ga4", "ga4_status_code", "ga4_response_ok", "has_email", "has_phone",
                       "has_name"} else ("bigint" if c in {"id", "timestamp"} else "string"))
    for c in EVENT_LOG_COLUMNS
]


def _hash_list(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.array(F.col(c)))


def outbox_rows(enriched: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Meta and GA4 payloads for every non-bot request with a JSON-object body.

    Requests rejected only for a missing name, id or time are still sent;
    only their log insert fails.  Optional fields are omitted, never null.
    """
    df = enriched.filter(F.col("is_bot") == F.lit(0))
    user_data = F.struct(
        F.col("client_ip").alias("client_ip_address"),
        or_empty(F.col("user_agent")).alias("client_user_agent"),
        _hash_list("hashed_em").alias("em"),
        _hash_list("hashed_fn").alias("fn"),
        _hash_list("hashed_ln").alias("ln"),
        _hash_list("hashed_ph").alias("ph"),
        _hash_list("hashed_external_id").alias("external_id"),
        F.when(F.col("r_fbp") != F.lit(""), F.col("r_fbp")).alias("fbp"),
        F.when(F.col("r_fbc") != F.lit(""), F.col("r_fbc")).alias("fbc"),
    )
    record = F.struct(
        F.col("b.event_name").alias("event_name"),
        F.col("event_time").alias("event_time"),
        F.col("b.event_id").alias("event_id"),
        or_empty(F.col("b.event_source_url")).alias("event_source_url"),
        F.lit("website").alias("action_source"),
        user_data.alias("user_data"),
    )
    meta_fields = [F.array(record).alias("data")]
    if site.meta_test_event_code:
        meta_fields.append(F.lit(site.meta_test_event_code).alias("test_event_code"))
    meta_payload = F.to_json(F.struct(*meta_fields))

    lname = F.lower(F.coalesce(F.col("b.event_name"), F.lit("")))
    ga_name = F.when(lname == "lead", "generate_lead").when(lname == "initiatecheckout", "begin_checkout").otherwise(lname)
    ga_event = F.struct(
        ga_name.alias("name"),
        F.struct(
            F.col("ga_session_id").alias("session_id"),
            F.lit(100).alias("engagement_time_msec"),
            or_empty(F.col("b.event_source_url")).alias("page_location"),
        ).alias("params"),
    )
    ga_payload = F.to_json(F.struct(
        F.col("ga_client_id").alias("client_id"),
        F.array(ga_event).alias("events"),
        F.when(F.col("hashed_em") != F.lit(""),
               F.struct(F.struct(F.col("hashed_em").alias("value")).alias("email"))).alias("user_properties"),
    ))
    meta_skip = F.lit("" if site.meta_configured else "missing meta env")
    ga_skip = (F.lit("missing ga4 env") if not site.ga4_configured
               else F.when(is_page_view(F.col("b.event_name")), F.lit("pageview")).otherwise(F.lit("")))
    both = F.array(
        F.struct(F.lit("meta").alias("destination"), meta_skip.alias("skip_reason"), meta_payload.alias("payload")),
        F.struct(F.lit("ga4").alias("destination"), ga_skip.alias("skip_reason"), ga_payload.alias("payload")),
    )
    out = df.select("request_id", F.explode(both).alias("o")).select("request_id", "o.*")
    return out.withColumn("payload", F.when(F.col("skip_reason") == F.lit(""), F.col("payload")))


def undelivered_events(enriched: DataFrame, receipts: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Events that no receipt says a destination has taken, once each, with the
    payload to send again.

    Browsers repeat a request whose answer they miss, so requests of equal
    ``event_name`` and ``event_id`` are one event, sent as the first of them
    was; without an ``event_id`` each request is its own.  ``outcome`` tells
    whether the event was refused (``rejected``), lost on the way (``failed``)
    or never answered (``pending``).
    """
    requests = accepted(enriched)
    payloads = outbox_rows(requests, site).filter(F.col("payload").isNotNull()).dropDuplicates(["request_id", "destination"])
    names = requests.select("request_id", "event_name", or_empty(F.col("event_id")).alias("event_id")).dropDuplicates(["request_id"])
    status = F.col("status_code")
    answers = receipts.groupBy("request_id", "destination").agg(
        F.max(F.coalesce(status.between(200, 299), F.lit(False))).alias("taken"), F.max(F.coalesce(status.between(400, 499), F.lit(False))).alias("refused"))
    rows = payloads.join(names, "request_id").join(answers, ["request_id", "destination"], "left")
    alone = F.when(F.col("event_id") == "", F.col("request_id"))
    events = rows.groupBy("destination", "event_name", "event_id", alone.alias("alone")).agg(
        F.min(F.struct("request_id", "payload")).alias("first"), F.count(F.lit(1)).alias("requests"),
        F.max("taken").alias("taken"), F.max("refused").alias("refused"))
    outcome = F.when(F.col("refused"), "rejected").when(F.col("taken").isNotNull(), "failed").otherwise("pending")
    return events.filter(~F.coalesce("taken", F.lit(False))).select(
        "destination", "first.request_id", "event_name", "event_id", "requests", outcome.alias("outcome"), "first.payload")


def best_receipts(receipts: DataFrame) -> DataFrame:
    """One outcome per request and destination from its receipts.

    A receipt without a status code is a transport failure (status 0, its
    error text as body).  Identical repeats count once; among different
    receipts a successful one wins, then the higher status, then the smaller
    body - a deterministic choice, so applying receipts twice or in any
    order gives the same result.  Result columns: ``request_id`` and
    ``<dest>_receipt`` structs with ``status``, ``ok`` and ``body``.
    """
    r = receipts.filter(F.col("destination").isin(*DESTINATIONS))
    status = F.coalesce(F.col("status_code"), F.lit(0))
    ok = F.when(F.col("status_code").between(200, 299), F.lit(1)).otherwise(F.lit(0))
    body = F.when(F.col("status_code").isNull(), or_empty(F.col("error"))).otherwise(or_empty(F.col("response_body")))
    ranked = r.select(
        "request_id", "destination",
        F.struct((F.lit(1) - ok).alias("rank_fail"), (-status).alias("rank_status"), body.alias("body"),
                 status.cast("int").alias("status"), ok.cast("int").alias("ok")).alias("rec"),
    )
    aggs = [F.min(F.when(F.col("destination") == d, F.col("rec"))).alias(f"{d}_receipt") for d in DESTINATIONS]
    return ranked.groupBy("request_id").agg(*aggs)


def apply_receipts(event_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """``event_log`` with each destination's delivery outcome folded in.

    Bots were never sent (0, 0, ''); a non-bot event without a receipt stays
    pending (0, 0, '').  Receipts without an event row are ignored.
    """
    best = best_receipts(receipts)
    df = event_log.join(best, event_log["id"] == best["request_id"], "left").drop("request_id")
    cols = {}
    for d in DESTINATIONS:
        rec = F.col(f"{d}_receipt")
        human = F.col("is_bot") == F.lit(0)
        cols[f"sent_to_{d}"] = flag(human)
        cols[f"{d}_status_code"] = F.when(human, F.coalesce(rec["status"], F.lit(0))).otherwise(F.lit(0)).cast("int")
        cols[f"{d}_response_ok"] = F.when(human, F.coalesce(rec["ok"], F.lit(0))).otherwise(F.lit(0)).cast("int")
        cols[f"{d}_response_body"] = F.when(human, F.coalesce(rec["body"], F.lit(""))).otherwise(F.lit(""))
        cols[f"{d}_has_receipt"] = human & rec.isNotNull()
    return df.withColumns(cols).drop(*(f"{d}_receipt" for d in DESTINATIONS))
