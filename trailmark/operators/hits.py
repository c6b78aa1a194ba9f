"""Page-hit operators: routing disposition, campaign parameters, cookies, ids.

Every function is a per-row projection except :func:`distinct_hits`, which
removes re-sent log lines (rows sharing a ``hit_id`` are identical copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, SiteConfig
from trailmark.functions import urls
from trailmark.functions.cookies import cookie_name_count, cookie_pairs, cookie_value
from trailmark.functions.identity import fb_payload, sub_domain_index
from trailmark.functions.text import or_empty, present
from trailmark.schemas import UTM_COLUMNS

# Path suffixes of static assets; such requests are not page views.
ASSET_EXTENSIONS = (
    "js", "css", "png", "jpg", "jpeg", "gif", "svg", "ico", "woff", "woff2", "ttf", "eot",
    "map", "json", "webp", "avif", "mp4", "webm", "pdf", "xml", "txt", "robots",
)
# Path prefixes of API, tracking, webhook and dashboard routes.
NON_PAGE_PREFIXES = (
    "/tracker", "/analytics", "/scripts/", "/webhook/", "/checkout-session", "/api/", "/dash",
)
HOME_PATHS = ("/", "/index.html")
CLICK_ID_PARAMS = ("fbclid", "gclid", "msclkid")


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``; re-sent lines are identical copies."""
    return hits.dropDuplicates(["hit_id"])


def disposition(path: Column, host: Column, site: SiteConfig = DEFAULT_SITE) -> Column:
    """'ignored', 'gone', 'redirect' or 'tracked'; only tracked hits feed sessions."""
    # One pattern, as Spark derives the path anew for every test of it.
    ignored = path.rlike(r"(?i:\.(" + "|".join(ASSET_EXTENSIONS) + r"))\z|\A(" + "|".join(NON_PAGE_PREFIXES) + ")")
    return (
        F.when(ignored, F.lit("ignored"))
        .when(~path.isin(*HOME_PATHS), F.lit("gone"))
        .when(host == F.lit(site.apex_host), F.lit("redirect"))
        .otherwise(F.lit("tracked"))
    )


def request_host(host: Column, url: Column) -> Column:
    """Host header, else the URL's host; lower-cased, without port."""
    return F.coalesce(urls.bare_host(F.when(present(host), host).otherwise(urls.url_host(url))), F.lit(""))


def with_campaign_params(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add raw click ids and decoded UTM tags of ``url_col`` ('' when absent)."""
    query = urls.url_query(F.col(url_col))
    cols = {name: urls.raw_param(query, name) for name in CLICK_ID_PARAMS}
    cols.update({name: F.coalesce(urls.decoded_param(query, name), F.lit("")) for name in UTM_COLUMNS})
    return df.withColumns(cols)


def enrich_hits(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add ``path``, ``req_host``, ``disposition`` and campaign parameters to hits."""
    path = urls.url_path(F.col("url"))
    host = request_host(F.col("host"), F.col("url"))
    df = hits.withColumns({"path": path, "req_host": host})
    df = df.withColumn("disposition", disposition(F.col("path"), F.col("req_host"), site))
    return with_campaign_params(df)


def hit_enrichment(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per distinct hit: disposition, raw click ids and decoded UTM tags."""
    df = enrich_hits(distinct_hits(hits), site)
    return df.select("hit_id", "disposition", *CLICK_ID_PARAMS, *UTM_COLUMNS)


def cookie_values(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per distinct hit: visitor, Meta and analytics cookie values and name count."""
    df = distinct_hits(hits).select("hit_id", cookie_pairs(F.col("cookie")).alias("pairs"))
    p = F.col("pairs")
    return df.select(
        "hit_id",
        cookie_value(p, site.session_cookie).alias("vsid"),
        cookie_value(p, site.external_id_cookie).alias("veid"),
        cookie_value(p, "_fbp").alias("fbp"),
        cookie_value(p, "_fbc").alias("fbc"),
        cookie_value(p, "_ga").alias("ga"),
        cookie_name_count(p).cast("int").alias("n_names"),
    )


def _first_present(*cols: Column) -> Column:
    expr = None
    for c in cols:
        expr = F.when(present(c), c) if expr is None else expr.when(present(c), c)
    return expr


def with_visitor_ids(df: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Add ``session_id``, ``external_id``, ``id_source``, ``new_visitor`` and the
    hit's Meta cookies ``fbp``/``fbc`` from its request and issued cookies.

    A visitor's first hit has no cookie yet; the ids the server issued on that
    response identify it.  A hit with neither gets an id derived from its own
    ``hit_id`` (deterministic, so reruns agree).
    """
    req = cookie_pairs(F.col("cookie"))
    iss = cookie_pairs(F.col("issued_cookie"))
    df = df.withColumns({"_req": req, "_iss": iss})
    r, i = F.col("_req"), F.col("_iss")
    vsid_r, vsid_i = cookie_value(r, site.session_cookie), cookie_value(i, site.session_cookie)
    veid_r, veid_i = cookie_value(r, site.external_id_cookie), cookie_value(i, site.external_id_cookie)
    fbp_r, fbp_i = cookie_value(r, "_fbp"), cookie_value(i, "_fbp")
    fbc_r, fbc_i = cookie_value(r, "_fbc"), cookie_value(i, "_fbc")
    derived = F.sha2(F.col("hit_id").cast("string"), 256)
    df = df.withColumns({
        "session_id": _first_present(vsid_r, vsid_i).otherwise(derived),
        "id_source": F.when(present(vsid_r), "cookie").when(present(vsid_i), "issued").otherwise("derived"),
        "new_visitor": ~present(vsid_r),
        "external_id": _first_present(veid_r, veid_i).otherwise(F.lit("")),
        "fbp": _first_present(fbp_r, fbp_i).otherwise(F.lit("")),
        "fbc": _first_present(fbc_i, fbc_r).otherwise(F.lit("")),
        "cookie_fbc": or_empty(fbc_r),
        "cookie_has_fbp": present(fbp_r),
        "issued_fbc": fbc_i,
    })
    return df.drop("_req", "_iss")


def visitor_ids(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per distinct hit: session id, external id, where the id came from."""
    df = with_visitor_ids(distinct_hits(hits), site)
    return df.select("hit_id", "session_id", "external_id", "id_source", "new_visitor")


def tracked_hits(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Tracked page views with everything the session fold needs.

    Re-sent copies are *not* removed here: copies are identical, so they
    cannot change a first/last fold, and skipping the dedup saves a shuffle
    of the largest table.
    """
    df = enrich_hits(hits, site).filter(F.col("disposition") == F.lit("tracked"))
    df = with_visitor_ids(df, site)
    return df.select(
        "hit_id", "ts_ms", "session_id", "external_id", "fbp", "fbc",
        F.col("ip").alias("ip_address"), "user_agent", "referrer", F.col("url").alias("landing_url"),
        *CLICK_ID_PARAMS, *UTM_COLUMNS,
    )


def meta_cookie_ids(hits: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per distinct hit: Meta cookie domain index, whether the click cookie had
    to be rebuilt for a new click id, whether a browser id had to be issued,
    and whether the issued click cookie has the expected form."""
    df = with_visitor_ids(with_campaign_params(distinct_hits(hits)), site)
    idx = sub_domain_index(F.col("host"))
    rebuilt = present(F.col("fbclid")) & (
        ~present(F.col("cookie_fbc")) | (fb_payload(F.col("cookie_fbc")) != F.col("fbclid"))
    )
    prefix = F.concat(F.lit("fb."), idx.cast("string"), F.lit("."))
    issued = F.col("issued_fbc")
    rest = F.substr(issued, F.length(prefix) + 1)
    issued_ok = F.coalesce(
        issued.startswith(prefix)
        & rest.rlike(r"^[0-9]+\.")
        & (F.regexp_replace(rest, r"^[0-9]+\.", "") == F.col("fbclid")),
        F.lit(False),
    )
    return df.select(
        "hit_id",
        idx.alias("sub_domain_index"),
        rebuilt.alias("fbc_rebuilt"),
        (~F.col("cookie_has_fbp")).alias("fbp_issued"),
        F.when(rebuilt, issued_ok).alias("issued_fbc_ok"),
    )
