"""What happened before a lead or a sale: the channels that led to leads, the
visits before purchases and the clicks before won CRM leads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.functions.contacts import match_key
from trailmark.functions.text import or_empty, present
from trailmark.operators import sessions as S
from trailmark.operators.purchases import dedup_purchases
from trailmark.plans import common
from trailmark.plans.crm import STAGE_WON
from trailmark.plans.traffic import LEAD_EVENT, NO_CHANNEL, visits
from trailmark.sources.tables import new_run_dir, write_table

DAY_MS = 86_400_000
START, LEAD, LOST = "start", "lead", "lost"


# ---- leads per channel by removal effect ---------------------------------------------------------

def path_steps(all_visits: DataFrame, lead_times: DataFrame) -> DataFrame:
    """How often visitors step from one state to another: ``source``, ``target``, ``n``.

    A visitor's path is the start, the channels of the visits in order, and
    ``lead`` or ``lost``.  ``lead_times`` has ``session_id`` and ``lead_ms``,
    the first lead; visits that start after it are left out.  A visitor has at
    most 48 visits a day, so the window over visits stays small for anyone.
    """
    leads = lead_times.select("session_id", "lead_ms")
    rows = all_visits.join(leads, "session_id", "left").filter("lead_ms is null or start_ms <= lead_ms")
    order = Window.partitionBy("session_id").orderBy("start_ms", "visit_no")
    channel = F.coalesce("channel", F.lit(NO_CHANNEL))
    end = F.when(F.col("lead_ms").isNull(), LOST).otherwise(LEAD)
    ahead = rows.select(channel.alias("channel"), F.lag(channel).over(order).alias("before"), F.lead(channel).over(order).alias("after"), end.alias("end"))
    step = lambda a, b: F.struct(a.alias("source"), b.alias("target"))
    steps = F.array(step(F.col("channel"), F.coalesce("after", "end")), F.when(F.col("before").isNull(), step(F.lit(START), F.col("channel"))))
    return ahead.select(F.explode(F.array_compact(steps)).alias("s")).groupBy("s.source", "s.target").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: list[tuple[str, str, int]]) -> list[tuple[str, float, float, float]]:
    """``channel``, ``removal_effect``, ``share`` and ``leads`` from counted steps.

    The steps make a Markov chain.  A channel's removal effect is the share of
    the chance to reach a lead that goes when all steps into it are lost.
    """
    channels = sorted({a for a, _, _ in steps} - {START})
    states = [START, *channels]
    place = {state: i for i, state in enumerate(states)}
    moves, to_lead = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for source, target, n in steps:
        total[place[source]] += n
        if target == LEAD:
            to_lead[place[source]] += n
        elif target != LOST:
            moves[place[source], place[target]] += n
    leads = float(to_lead.sum())
    if not leads:
        return [(channel, 0.0, 0.0, 0.0) for channel in channels]
    moves, to_lead = moves / total[:, None], to_lead / total

    def chance(removed: int | None = None) -> float:
        kept = moves.copy()
        if removed is not None:
            kept[:, removed] = 0.0
        return float(np.linalg.solve(np.eye(len(states)) - kept, to_lead)[0])

    whole = chance()
    effects = [1 - chance(place[channel]) / whole for channel in channels]
    return [(channel, x, x / sum(effects), x / sum(effects) * leads) for channel, x in zip(channels, effects)]


def data_driven_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads credited to each channel by how many would be lost without it, over all visitors' paths.

    Only the counted steps, a few for each pair of channels, reach the driver."""
    leads = (common.light_event_log(spark, data_dir)
             .filter((F.col("event_name") == LEAD_EVENT) & (F.col("is_bot") == 0) & present(F.col("session_id")))
             .groupBy("session_id").agg(F.min("received_ms").alias("lead_ms")))
    steps = path_steps(visits(common.tracked_hit_rows(spark, data_dir)), leads).collect()
    return spark.createDataFrame(removal_effects([tuple(r) for r in steps]), "channel string, removal_effect double, share double, leads double")


# ---- visits before purchases ---------------------------------------------------------------------

def purchase_journeys(purchases: DataFrame, buyer_visits: DataFrame) -> DataFrame:
    """Each purchase with its buyer's visits until then: their number, the first
    and last one's channel, and the seconds since the first.

    ``buyer_visits`` are visits with their visitor's ``buyer`` key, which
    purchases hold as ``hashed_external_id``.  Visits and purchases are put in
    order within each buyer's day, and what earlier days add comes from one
    summary row per day, so purchases are never paired with visits and no
    buyer is left to a single task.  Purchases without a key go around that.
    """
    known = present(F.col("hashed_external_id"))
    visit = F.struct("start_ms", "session_id", "visit_no", F.coalesce("channel", F.lit(NO_CHANNEL)).alias("channel"))
    seen = buyer_visits.select("buyer", F.floor(F.col("start_ms") / 1000).alias("at"), F.lit(0).alias("kind"), visit.alias("visit"))
    bought = purchases.filter(known).select(F.col("hashed_external_id").alias("buyer"), F.col("created_at").alias("at"), F.lit(1).alias("kind"), "id", "value")
    rows = seen.unionByName(bought, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") * 1000 / DAY_MS))

    def so_far(window, suffix: str) -> list:
        return [F.count("visit").over(window).alias(f"n_{suffix}"), F.min("visit").over(window).alias(f"first_{suffix}"), F.max("visit").over(window).alias(f"last_{suffix}")]

    in_day = Window.partitionBy("buyer", "day").orderBy("at", "kind")
    today = rows.select("*", *so_far(in_day, "today")).filter("kind = 1")
    days = rows.groupBy("buyer", "day").agg(F.count("visit").alias("n"), F.min("visit").alias("first"), F.max("visit").alias("last"))
    past = Window.partitionBy("buyer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("buyer", "day", F.sum("n").over(past).alias("n_before"), F.min("first").over(past).alias("first_before"), F.max("last").over(past).alias("last_before"))
    first = F.least("first_today", "first_before")
    found = today.join(before, ["buyer", "day"], "left").select(
        "id", "value", (F.col("n_today") + F.coalesce("n_before", F.lit(0))).alias("visits"), first["channel"].alias("first_channel"),
        F.greatest("last_today", "last_before")["channel"].alias("last_channel"), (F.col("at") - F.floor(first["start_ms"] / 1000)).alias("seconds_to_purchase"))
    unknown = purchases.filter(~known).select("id", "value", F.lit(0).cast("bigint").alias("visits"))
    return found.unionByName(unknown, allowMissingColumns=True)


def purchase_journeys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its buyer's visits before it: how many, first and last channel, and how long it took."""
    purchases = dedup_purchases(common.table(spark, data_dir, "purchase_log"))
    keys = purchases.select(F.col("hashed_external_id").alias("buyer")).filter(present(F.col("buyer"))).distinct()
    buyers = common.sessions(spark, data_dir).filter(present(F.col("external_id"))).select("session_id", match_key(F.col("external_id")).alias("buyer"))
    buyers = buyers.join(keys, "buyer", "left_semi")
    seen = visits(common.tracked_hit_rows(spark, data_dir, only_sessions=buyers))
    return purchase_journeys(purchases, seen.join(buyers, "session_id"))


# ---- clicks before won leads ---------------------------------------------------------------------

CLICK_IDS = {"google": "gclid", "meta": "fbc"}


def won_lead_conversions(leads: DataFrame, stage_changes: DataFrame, hit_rows: DataFrame) -> DataFrame:
    """Two conversions for each won lead, one per ad platform, with the last
    click id that the lead's visitor had brought by the time of the win.

    A lead without a win time or a click id stays in, with the reason why it
    can't be sent.  Repeated rows of a lead count once.
    """
    won = (leads.filter(F.col("deleted_at").isNull() & (F.col("stage") == STAGE_WON)).groupBy("lead_id")
           .agg(F.max(F.struct("first_seen_at", "web_ref", "sale_value")).alias("lead")).select("lead_id", "lead.web_ref", F.col("lead.sale_value").alias("value")))
    wins = stage_changes.filter(F.col("stage") == STAGE_WON).groupBy("lead_id").agg(F.min("changed_at").alias("won_at"))
    won = won.join(wins, "lead_id", "left")
    moments = won.filter(F.col("won_at").isNotNull()).select(F.col("lead_id").alias("request_id"), F.col("web_ref").alias("session_id"), F.col("won_at").alias("received_ms"))
    clicks = S.asof_last_values(hit_rows, moments, tuple(CLICK_IDS.values())).withColumnRenamed("request_id", "lead_id")
    each = F.array(*(F.struct(F.lit(platform).alias("destination"), or_empty(F.col(click)).alias("click_id")) for platform, click in CLICK_IDS.items()))
    rows = won.join(clicks, "lead_id", "left").select("lead_id", "won_at", "value", F.explode(each).alias("c"))
    reason = F.when(F.col("won_at").isNull(), "no win time").when(F.col("c.click_id") == "", "no click id").otherwise("")
    return rows.select("lead_id", "c.destination", "won_at", "c.click_id", "value", F.lit("BRL").alias("currency"), reason.alias("skip_reason"))


def won_lead_conversions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed of won CRM leads for the ad platforms, with the click before each win, and return it.

    The feed replaces the one before it, so no run writes a conversion twice."""
    leads = common.table(spark, data_dir, "crm_leads")
    refs = leads.filter(F.col("deleted_at").isNull() & (F.col("stage") == STAGE_WON) & present(F.col("web_ref"))).select(F.col("web_ref").alias("session_id"))
    feed = won_lead_conversions(leads, common.table(spark, data_dir, "crm_stage_changes"), common.tracked_hit_rows(spark, data_dir, only_sessions=refs))
    path = new_run_dir(spark, "won-leads")
    write_table(feed, path, ["destination"])
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)
