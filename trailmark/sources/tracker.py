"""Decoding of conversion requests posted by the site's tracking snippet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark import schemas
from trailmark.functions.text import js_trim, present

REJECT_BAD_JSON = "bad_json"
REJECT_MISSING_FIELD = "missing_field"


def parse_tracker_requests(requests: DataFrame) -> DataFrame:
    """Decode request bodies with the declared body schema and classify them.

    Adds ``is_object`` (the body is a JSON object), ``b`` (the decoded body
    struct), ``event_name``, ``event_id``, ``event_time`` (long),
    ``accepted``, ``reject_reason`` and ``client_ip`` (edge header, else the
    first forwarded address).  Leaves are decoded as text, so a JSON number
    in a contact field is kept as its text rather than rejecting the event,
    and a quoted ``event_time`` such as "5" is accepted as 5.
    """
    body = F.col("body")
    # Text after the object shows when the body stands inside other JSON.  Each of
    # the two frames catches what could pass as the end of the other.
    strict = {"allowSingleQuotes": "false"}
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, string>>", strict)
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":1}')), "v map<string, string>, end int", strict)
    is_object = F.coalesce(F.json_object_keys(body).isNotNull() & (F.size(in_array) == 1) & (in_object["end"] == 1), F.lit(False))
    parsed = F.from_json(body, schemas.TRACKER_BODY)
    df = requests.withColumns({"is_object": is_object, "b": parsed})
    t = F.col("b.event_time")
    event_time = F.when(F.col("is_object") & t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))
    df = df.withColumn("event_time", event_time)
    missing = F.col("b.event_name").isNull() | F.col("b.event_id").isNull() | F.col("event_time").isNull()
    reason = (
        F.when(~F.col("is_object"), F.lit(REJECT_BAD_JSON))
        .when(missing, F.lit(REJECT_MISSING_FIELD))
        .otherwise(F.lit(""))
    )
    forwarded = js_trim(F.substring_index(F.coalesce(F.col("forwarded_for"), F.lit("")), ",", 1))
    client_ip = F.when(present(F.col("connecting_ip")), F.col("connecting_ip")).otherwise(forwarded)
    return df.withColumns({
        "reject_reason": reason,
        "accepted": reason == F.lit(""),
        "event_name": F.when(F.col("is_object"), F.col("b.event_name")),
        "event_id": F.when(F.col("is_object"), F.col("b.event_id")),
        "client_ip": F.coalesce(client_ip, F.lit("")),
    })


def request_parse_report(parsed: DataFrame) -> DataFrame:
    """One row per request: acceptance, reason, event identity, client address."""
    return parsed.select("request_id", "accepted", "reject_reason", "event_name", "event_id", "event_time", "client_ip")


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: rejected requests with their body and reason."""
    return parsed.filter(~F.col("accepted")).select(
        "request_id", "received_ms", "reject_reason", "body", "user_agent", "cookie")
