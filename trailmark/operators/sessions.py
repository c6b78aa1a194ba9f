"""Visitor sessions: one attribution row per visitor cookie.

A session is a fold of its tracked hits in (ts_ms, hit_id) order:

* from the **first** hit, even where empty: external_id, fbp, ip_address,
  user_agent, referrer, landing_url and created_at;
* the **last non-empty** value of each campaign column on its own: fbclid,
  gclid, msclkid, fbc and the five UTM tags;
* updated_at from the last hit.

The fold is kept as a *state* whose every column is a ``min`` or ``max`` of a
struct led by the order key ``(ts_ms, hit_id)``.  Such a state is a
commutative, idempotent monoid: folding hits, merging a stored state with a
later slice, replaying a slice twice and streaming micro-batches all reduce
to the same ``groupBy(session_id)`` of ``min``/``max``, whatever the arrival
order (late hits included).  The aggregation is partial on the map side, so
one very hot visitor (a monitoring probe) costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.joins import left_join_present
from trailmark.schemas import SESSION_COLUMNS, UTM_COLUMNS

FIRST_HIT_COLUMNS = ("external_id", "fbp", "ip_address", "user_agent", "referrer", "landing_url")
LAST_VALUE_COLUMNS = ("fbclid", "gclid", "msclkid", "fbc", *UTM_COLUMNS)
STATE_COLUMNS = ("session_id", "first_hit", "last_hit", *(f"last_{c}" for c in LAST_VALUE_COLUMNS))


def _nonempty(c: str) -> Column:
    return F.coalesce(F.col(c) != F.lit(""), F.lit(False))


def hit_states(hit_rows: DataFrame) -> DataFrame:
    """One single-hit state per tracked hit (see :func:`trailmark.operators.hits.tracked_hits`)."""
    first = F.struct(
        F.col("ts_ms"), F.col("hit_id"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in FIRST_HIT_COLUMNS),
    )
    cols = [F.col("session_id"), first.alias("first_hit"), F.struct("ts_ms", "hit_id").alias("last_hit")]
    for c in LAST_VALUE_COLUMNS:
        cols.append(
            F.when(_nonempty(c), F.struct("ts_ms", "hit_id", F.col(c).alias("value"))).alias(f"last_{c}")
        )
    return hit_rows.select(*cols)


def combine_states(states: DataFrame) -> DataFrame:
    """Reduce any number of states per session to one (the monoid operation)."""
    aggs = [F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit")]
    aggs += [F.max(f"last_{c}").alias(f"last_{c}") for c in LAST_VALUE_COLUMNS]
    return states.groupBy("session_id").agg(*aggs)


def fold_sessions(hit_rows: DataFrame) -> DataFrame:
    """Session states of a set of tracked hits."""
    return combine_states(hit_states(hit_rows))


def first_hits(hit_rows: DataFrame) -> DataFrame:
    """``session_id`` and the ``first_hit`` of its state, as far as :func:`session_at_arrival` needs it."""
    first = F.struct("ts_ms", "hit_id", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("external_id", "fbp")))
    return hit_rows.groupBy("session_id").agg(F.min(first).alias("first_hit"))


def merge_states(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Stored states merged with the states of a later slice of hits."""
    return combine_states(stored.select(*STATE_COLUMNS).unionByName(increment.select(*STATE_COLUMNS)))


def finalize_sessions(states: DataFrame) -> DataFrame:
    """The public ``sessions`` columns of session states."""
    cols = {
        "session_id": F.col("session_id"),
        "created_at": F.floor(F.col("first_hit.ts_ms") / 1000).cast("bigint"),
        "updated_at": F.floor(F.col("last_hit.ts_ms") / 1000).cast("bigint"),
    }
    for c in FIRST_HIT_COLUMNS:
        cols[c] = F.col(f"first_hit.{c}")
    for c in LAST_VALUE_COLUMNS:
        cols[c] = F.coalesce(F.col(f"last_{c}.value"), F.lit(""))
    return states.select(*(cols[c].alias(c) for c in SESSION_COLUMNS))


def channel(gclid: Column, fbclid: Column, fbc: Column, source: Column, medium: Column) -> Column:
    """Marketing channel of a session: 'google', 'meta', 'organico' or NULL.

    Tags compare lower-cased; a paid medium contains cpc, ppc or paid.
    Click ids decide first; Microsoft clicks play no part.
    """
    src = F.lower(F.coalesce(source, F.lit("")))
    med = F.lower(F.coalesce(medium, F.lit("")))

    def has(c: Column) -> Column:
        return F.coalesce(c != F.lit(""), F.lit(False))

    paid = med.contains("cpc") | med.contains("ppc") | med.contains("paid")
    google = has(gclid) | (src.contains("google") & paid) | src.contains("adwords")
    meta = (
        has(fbclid) | has(fbc) | src.contains("facebook") | src.contains("instagram")
        | src.contains("meta") | src.isin("ig", "fb")
    )
    organic = (src != F.lit("")) | (med != F.lit(""))
    return (
        F.when(google, F.lit("google")).when(meta, F.lit("meta"))
        .when(organic, F.lit("organico")).otherwise(F.lit(None).cast("string"))
    )


def session_channel(sessions: DataFrame) -> DataFrame:
    """``session_id, channel`` for every session."""
    return sessions.select(
        "session_id",
        channel(F.col("gclid"), F.col("fbclid"), F.col("fbc"), F.col("utm_source"), F.col("utm_medium")).alias("channel"),
    )


def asof_last_values(
    hit_rows: DataFrame,
    events: DataFrame,
    columns: tuple[str, ...],
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """For each event, the last non-empty value of ``columns`` among its
    session's hits at or before the event's arrival.

    ``events`` has ``request_id, session_id, received_ms``; the result has
    ``request_id`` and one ``<column>`` per column (NULL when no earlier hit
    carried a value).  A hit at the same millisecond counts as earlier.

    This is an as-of join done as a segmented prefix scan, so a session with a
    huge number of hits is never handled by a single task: time is cut into
    buckets; a running ``max`` inside each (session, bucket) window answers
    from the event's own bucket, and a carry (the max over all earlier
    buckets, computed on one summary row per session and bucket) answers from
    before it.  The last row of each scanned bucket is that summary, so hits and
    events are read and shuffled once for both.
    """
    state = {c: f"_s_{c}" for c in columns}
    any_value = None
    for c in columns:
        cond = F.coalesce(F.col(c) != F.lit(""), F.lit(False))
        any_value = cond if any_value is None else (any_value | cond)
    hits = hit_rows.filter(any_value & F.col("session_id").isNotNull()).select(
        "session_id", F.col("ts_ms").alias("_ts"), F.lit(0).alias("_kind"), F.col("hit_id").alias("_seq"),
        *(F.when(F.coalesce(F.col(c) != F.lit(""), F.lit(False)),
                 F.struct(F.col("ts_ms"), F.col("hit_id"), F.col(c).alias("value"))).alias(state[c])
          for c in columns),
    )
    evs = events.filter(F.col("session_id").isNotNull() & (F.col("session_id") != F.lit(""))).select(
        "session_id", F.col("received_ms").alias("_ts"), F.lit(1).alias("_kind"), F.col("request_id").alias("_seq"),
        *(F.lit(None).cast(hits.schema[state[c]].dataType).alias(state[c]) for c in columns),
    )
    # The join below adds a filter on NULL keys to one side only.  Keys without NULLs leave both sides alike, which lets Spark share the shuffle.
    bucket = F.coalesce(F.floor(F.col("_ts") / F.lit(bucket_ms)).cast("bigint"), F.lit(0))
    in_order = Window.partitionBy("session_id", "_bucket").orderBy("_ts", "_kind", "_seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = hits.unionByName(evs).withColumn("_bucket", bucket).select(
        "session_id", "_bucket", "_kind", "_seq", F.lead("_kind").over(in_order).isNull().alias("_last"),
        *(F.max(state[c]).over(so_far).alias(f"_run_{c}") for c in columns),
    )

    before = Window.partitionBy("session_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = scanned.filter(F.col("_last")).select(
        "session_id", "_bucket", *(F.max(f"_run_{c}").over(before).alias(f"_carry_{c}") for c in columns)
    )
    joined = scanned.filter(F.col("_kind") == F.lit(1)).join(carry, ["session_id", "_bucket"], "left")
    return joined.select(
        F.col("_seq").alias("request_id"),
        *(F.greatest(F.col(f"_run_{c}"), F.col(f"_carry_{c}"))["value"].alias(c) for c in columns),
    )


def session_at_arrival(
    hit_rows: DataFrame,
    states: DataFrame,
    events: DataFrame,
    last_columns: tuple[str, ...] = ("fbc", "fbclid"),
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """Each event's session as it stood when the event arrived.

    Returns ``request_id``, ``has_earlier_hit``, the first-hit ``external_id``
    and ``fbp`` and the as-of last non-empty ``last_columns`` ('' when the
    session had earlier hits but none carried a value; all NULL when there was
    no earlier hit or no session id).  The first earlier hit is the session's
    first hit overall whenever that one is not later than the event, so only
    the last-value columns need the as-of scan; without any there is none.
    """
    ev = events.select("request_id", "session_id", "received_ms")
    firsts = states.select("session_id", F.col("first_hit"))
    base = left_join_present(ev, firsts, "session_id").select(
        "request_id",
        (F.coalesce(F.col("session_id") != F.lit(""), F.lit(False))
         & F.coalesce(F.col("first_hit.ts_ms") <= F.col("received_ms"), F.lit(False))).alias("has_earlier_hit"),
        F.col("first_hit.external_id").alias("_first_external_id"),
        F.col("first_hit.fbp").alias("_first_fbp"),
    )
    out = base
    if last_columns:
        out = base.join(asof_last_values(hit_rows, ev, last_columns, bucket_ms), "request_id", "left")
    cols = [
        F.col("request_id"), F.col("has_earlier_hit"),
        F.when(F.col("has_earlier_hit"), F.col("_first_external_id")).alias("external_id"),
        F.when(F.col("has_earlier_hit"), F.col("_first_fbp")).alias("fbp"),
    ]
    cols += [F.when(F.col("has_earlier_hit"), F.coalesce(F.col(c), F.lit(""))).alias(c) for c in last_columns]
    return out.select(*cols)
