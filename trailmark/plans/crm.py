"""CRM funnel and lead-attribution reports.

Every report starts from the window's CRM leads (not deleted, first seen in
the window) and is a single aggregation over them; attribution joins each
lead's ``web_ref`` (the visitor cookie it came from) with that visitor's
session channel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.config import DEFAULT_SITE, DEFAULT_WINDOW, HALF_YEAR, ReportWindow, SiteConfig
from trailmark.functions.text import blank_as, money_sum, present, round_half_up
from trailmark.operators import sessions as S
from trailmark.operators.joins import left_join_present
from trailmark.plans import common

STAGE_NEW, STAGE_QUALIFIED, STAGE_QUOTED, STAGE_WON, STAGE_LOST = "novo", "qualificado", "orcado", "ganho", "perdido"
# Pipeline stages in funnel order with their display labels.
STAGE_LABELS = (
    ("novo", "Novo"), ("qualificado", "Qualificado"), ("orcado", "Orçado"),
    ("ganho", "Ganho"), ("perdido", "Perdido"),
)
# The 27 Brazilian federative unit codes, in display order.
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)
UNKNOWN_ORIGIN = "desconhecido"
PAID_ORIGINS = ("meta", "google")
ORIGIN_LABELS = {
    "meta": "Meta / CTWA", "google": "Google Ads", "organico": "Orgânico", "indicacao": "Indicação", "remarketing": "Remarketing",
    "instagram": "Instagram", "google_meu_negocio": "Google Meu Negócio", "site": "Site", "whatsapp": "WhatsApp", "outro": "Outro",
    "manual": "Cadastro manual", "desconhecido": "Desconhecido",
}

# Labels of the codes that the CRM's forms write.
SEGMENT_LABELS = {
    "product": {"divisorias_modular": "Divisórias Modular", "parede_drywall": "Parede Drywall", "forro_modular": "Forro Modular"},
    "environment": {"residencial": "Residencial", "comercial": "Comercial"},
    "property": {"sala_comercial": "Sala Comercial", "galpao": "Galpão", "casa": "Casa", "apartamento": "Apartamento"},
    "loss_reason": {
        "preco_alto": "Preço acima do esperado", "concorrente": "Fechou com concorrente", "sem_retorno": "Sem retorno",
        "sem_orcamento": "Sem orçamento no momento", "projeto_pausado": "Projeto pausado/adiado",
        "prazo_incompativel": "Prazo incompatível", "fora_regiao": "Fora da região",
        "servico_nao_oferecido": "Serviço não oferecido", "desqualificado": "Desqualificado/curioso",
        "pagamento_incompativel": "Pagamento incompatível", "pesquisando": "Ainda pesquisando",
        "impossibilidade_tecnica": "Impossibilidade técnica", "obra_nao_pronta": "Obra não está pronta",
        "decisao_terceiros": "Decisão de terceiros", "demora_atendimento": "Demora no atendimento",
        "orcamento_comparativo": "Orçamento comparativo", "ticket_baixo": "Ticket muito baixo",
        "desistiu": "Desistiu do projeto",
    },
}


def _count_by(leads: DataFrame, column: str) -> DataFrame:
    return (leads.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("k"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("k")))


def crm_funnel(leads: DataFrame) -> DataFrame:
    return leads.groupBy("stage").agg(F.count(F.lit(1)).alias("n"))


def crm_deal_value(leads: DataFrame) -> DataFrame:
    return leads.agg(
        F.coalesce(money_sum(F.when(F.col("stage") == STAGE_QUOTED, F.col("quote_value"))), F.lit(0.0)).alias("pending_revenue"),
        F.coalesce(money_sum(F.when(F.col("stage") == STAGE_WON, F.col("sale_value"))), F.lit(0.0)).alias("won_revenue"),
    )


def crm_by_product(leads: DataFrame) -> DataFrame:
    return (leads.filter(F.col("product_interest").isNotNull())
            .groupBy(F.col("product_interest").alias("k"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(money_sum(F.when(F.col("stage") == STAGE_WON, F.col("sale_value"))), F.lit(0.0)).alias("won"))
            .orderBy(F.desc("n"), F.asc("k")))


def crm_by_environment(leads: DataFrame) -> DataFrame:
    return _count_by(leads, "environment_type")


def crm_by_property(leads: DataFrame) -> DataFrame:
    return _count_by(leads, "property_type")


def crm_loss_reasons(leads: DataFrame) -> DataFrame:
    return _count_by(leads.filter(F.col("stage") == STAGE_LOST), "loss_reason")


def crm_by_state(leads: DataFrame) -> DataFrame:
    return leads.filter(present(F.col("uf"))).groupBy(F.col("uf").alias("k")).agg(F.count(F.lit(1)).alias("n"))


def crm_top_cities(leads: DataFrame, k: int = 15) -> DataFrame:
    return (leads.filter(present(F.col("city"))).groupBy(F.col("city").alias("k"), F.col("uf"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("k"), F.asc_nulls_first("uf")).limit(k))


def crm_totals(leads: DataFrame) -> DataFrame:
    return leads.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("stage") == STAGE_QUALIFIED).alias("qualified"),
        F.count_if(F.col("stage") == STAGE_WON).alias("sales"),
    )


def crm_daily_leads(leads: DataFrame) -> DataFrame:
    return (leads.groupBy(common.day_of_millis("first_seen_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("date"))


def with_origins(leads: DataFrame, session_channels: DataFrame) -> DataFrame:
    """``leads`` with their stored origin and the effective origin after the
    web session's channel (if any) overrides it."""
    channels = session_channels.filter(F.col("channel").isNotNull())
    joined = left_join_present(leads, channels.select(F.col("session_id").alias("web_ref"), "channel"), "web_ref")
    stored = blank_as(F.col("origin"), UNKNOWN_ORIGIN)
    return joined.withColumns({
        "stored_origin": stored,
        "effective_origin": F.coalesce("channel", stored),
        "resolved": F.col("channel").isNotNull(),
    }).drop("channel")


def attribute_leads(leads: DataFrame, session_channels: DataFrame) -> DataFrame:
    return with_origins(leads, session_channels).select(
        "lead_id", "stored_origin", "web_ref", "effective_origin", "resolved", "stage", "sale_value")


def lead_counts(leads: DataFrame, *by: str) -> DataFrame:
    """All that the reports count of ``leads`` (see :func:`with_origins`), from one pass.

    One row for each value ``k`` of each segment, within the columns ``by``: number of
    leads, stages reached, values won and quoted, leads whose origin came from a
    session, and different sessions.  The segment ``all`` has one row."""
    def segment(name: str, k: F.Column, uf: F.Column | None = None) -> F.Column:
        uf = F.lit(None) if uf is None else uf
        return F.struct(F.lit(name).alias("segment"), k.cast("string").alias("k"), uf.cast("string").alias("uf"))

    stage = F.col("stage")
    segments = F.array(
        segment("all", F.lit("")), segment("stage", F.coalesce(stage, F.lit("null"))), segment("day", common.day_of_millis("first_seen_at")),
        segment("product", F.col("product_interest")), segment("environment", F.col("environment_type")),
        segment("property", F.col("property_type")), segment("loss_reason", F.when(stage == STAGE_LOST, F.col("loss_reason"))),
        segment("uf", F.when(present(F.col("uf")), F.col("uf"))), segment("city", F.when(present(F.col("city")), F.col("city")), F.col("uf")),
        segment("origin", F.col("effective_origin")))
    rows = leads.select(*by, "stage", "sale_value", "quote_value", "resolved", "web_ref",
                        F.explode(F.filter(segments, lambda s: s["k"].isNotNull())).alias("s"))
    session = F.when((F.col("s.segment") == "all") & present(F.col("web_ref")), F.col("web_ref"))
    return rows.groupBy(*by, F.col("s.segment").alias("segment"), F.col("s.k").alias("k"), F.col("s.uf").alias("uf")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(stage == STAGE_QUALIFIED).alias("qualified"), F.count_if(stage == STAGE_WON).alias("sales"),
        F.coalesce(money_sum(F.when(stage == STAGE_WON, F.col("sale_value"))), F.lit(0.0)).alias("won"),
        F.coalesce(money_sum(F.when(stage == STAGE_QUOTED, F.col("quote_value"))), F.lit(0.0)).alias("pending"),
        F.count_if("resolved").alias("resolved"), F.count_distinct(session).alias("sessions"))


def attributed_leads(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW,
                     site: SiteConfig = DEFAULT_SITE, leads: DataFrame | None = None) -> DataFrame:
    """Window leads (or the given ``leads``) attributed with the channels of
    the sessions they reference."""
    leads = common.crm_leads(spark, data_dir, window) if leads is None else leads
    return attribute_leads(leads, lead_session_channels(spark, data_dir, leads, site))


def lead_session_channels(spark: SparkSession, data_dir: str, leads: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """``session_id, channel`` of the sessions that ``leads`` reference."""
    refs = leads.filter(present(F.col("web_ref"))).select(F.col("web_ref").alias("session_id"))
    return S.session_channel(common.sessions(spark, data_dir, site, only_sessions=refs))


def leads_by_origin(attributed: DataFrame) -> DataFrame:
    return (attributed.groupBy(F.col("effective_origin").alias("k")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("k")))


def revenue_by_origin(attributed: DataFrame) -> DataFrame:
    return (attributed.filter(F.col("stage") == STAGE_WON)
            .groupBy(F.col("effective_origin").alias("k"))
            .agg(money_sum(F.coalesce(F.col("sale_value"), F.lit(0.0))).alias("won"), F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("won"), F.asc("k")))


def lead_to_sale_by_origin(attributed: DataFrame) -> DataFrame:
    """Per effective origin: window leads, leads won, win rate, won value and
    mean won value (a won lead without a sale value counts as won and adds
    nothing), closing the loop from a click to a sale."""
    won = F.coalesce(F.col("stage") == STAGE_WON, F.lit(False))
    return (attributed.groupBy(F.col("effective_origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(won).alias("won"),
        F.coalesce(money_sum(F.when(won, F.coalesce(F.col("sale_value"), F.lit(0.0)))), F.lit(0.0)).alias("won_value"),
    ).select(
        "origin", "leads", "won", (F.col("won") / F.col("leads")).alias("win_rate"), "won_value",
        F.when(F.col("won") > 0, F.col("won_value") / F.col("won")).alias("avg_won_value"),
    ).orderBy(F.desc("leads"), F.asc("origin")))


def attribution_coverage(attributed: DataFrame) -> DataFrame:
    return attributed.agg(
        F.count_if(F.col("resolved")).alias("attribution_resolved"),
        F.count_distinct(F.when(present(F.col("web_ref")), F.col("web_ref"))).alias("web_refs_seen"),
    )


def revenue_rollup(by_origin: DataFrame) -> DataFrame:
    """Origins, a paid subtotal, an other-origins subtotal and a grand total.

    Built with ``rollup(bucket, origin)``; both subtotals and the total are
    always present, at zero when empty.
    """
    spark = by_origin.sparkSession
    tagged = by_origin.select(
        F.when(F.col("k").isin(*PAID_ORIGINS), "paid").otherwise("other").alias("bucket"),
        F.col("k").alias("origin"), "n", "won",
    )
    scaffold = spark.createDataFrame(
        [("paid", None, 0, 0.0), ("other", None, 0, 0.0)], "bucket string, origin string, n bigint, won double")
    rolled = (tagged.unionByName(scaffold).rollup("bucket", "origin")
              .agg(F.sum("n").alias("n"), money_sum(F.col("won")).alias("won"), F.grouping_id().alias("gid"),
                   F.count("origin").alias("named")))
    rolled = rolled.filter((F.col("gid") > 0) | (F.col("named") > 0))
    level = F.when(F.col("gid") == 0, "origin").when(F.col("gid") == 1, "subtotal").otherwise("total")
    return rolled.select(level.alias("level"), "bucket", "origin", F.col("n").cast("bigint").alias("n"),
                         F.col("won").cast("double").alias("won"))


def origin_revenue_table(rollup: DataFrame) -> DataFrame:
    """The rows of :func:`revenue_rollup` as people read them: labelled and
    numbered, paid traffic first, each bucket's origins by value won, then its
    subtotal, and the total last."""
    origin, bucket, level = F.col("origin"), F.col("bucket"), F.col("level")
    named = F.coalesce(*(F.when(origin == code, label) for code, label in ORIGIN_LABELS.items()), origin)
    label = (F.when(level == "origin", named).when(level == "total", "Total")
             .when(bucket == "paid", "Tráfego (subtotal)").otherwise("Orgânico (subtotal)"))
    # One row for each origin, so few that a single task can number them.
    place = Window.orderBy((level == "total"), (bucket == "other"), (level == "subtotal"), F.desc("won"), "origin")
    return rollup.select(F.row_number().over(place).alias("position"), label.alias("label"), "n", "won").orderBy("position")


def stage_distribution(funnel: DataFrame) -> DataFrame:
    """Five known stages, zero-filled and labelled, with each stage's share of the largest."""
    spark = funnel.sparkSession
    labels = spark.createDataFrame([(i, k, lbl) for i, (k, lbl) in enumerate(STAGE_LABELS)],
                                   "pos int, k string, label string")
    counts = funnel.select(F.col("stage").alias("k"), "n")
    df = labels.join(counts, "k", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    top = df.agg(F.max("n").alias("max_n"))
    return _share_of_max(common.with_scalars(df, top)).orderBy("pos").select("k", "label", "n", "pct_of_max")


def state_distribution(by_state: DataFrame) -> DataFrame:
    """All 27 state codes, zero-filled, with each state's share of the busiest
    (the maximum also counts codes outside the list)."""
    spark = by_state.sparkSession
    codes = spark.createDataFrame([(i, c) for i, c in enumerate(STATE_CODES)], "pos int, k string")
    top = by_state.agg(F.max("n").alias("max_n"))
    df = codes.join(by_state, "k", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    df = common.with_scalars(df, top).withColumn("label", F.col("k"))
    return _share_of_max(df).orderBy("pos").select("k", "label", "n", "pct_of_max")


def segment_distribution(leads: DataFrame) -> DataFrame:
    """Leads by product, environment, property type, loss reason and city,
    labelled, with each value's share of its segment's largest.  A code
    without a label is shown as it is."""
    counts = {"product": crm_by_product(leads), "environment": crm_by_environment(leads), "property": crm_by_property(leads),
              "loss_reason": crm_loss_reasons(leads), "city": crm_top_cities(leads)}
    parts = []
    for segment, df in counts.items():
        uf = F.col("uf") if segment == "city" else F.lit(None).cast("string")
        known = SEGMENT_LABELS.get(segment, {})
        named = F.coalesce(*(F.when(F.col("k") == code, label) for code, label in known.items()), F.col("k"))
        label = F.when(present(uf), F.concat_ws("/", "k", uf)).otherwise(named)
        parts.append(df.select(F.lit(segment).alias("segment"), "k", uf.alias("uf"), label.alias("label"), "n"))
    rows = reduce(DataFrame.unionByName, parts)
    largest = rows.groupBy("segment").agg(F.max("n").alias("max_n"))
    return _share_of_max(rows.join(largest, "segment")).select("segment", "k", "uf", "label", "n", "pct_of_max")


def _share_of_max(df: DataFrame) -> DataFrame:
    """``round(100 n / max(1, max_n))``, halves up."""
    pct = round_half_up(F.lit(100) * F.col("n") / F.greatest(F.lit(1), F.coalesce(F.col("max_n"), F.lit(0))))
    return df.withColumn("pct_of_max", pct.cast("int"))


def funnel_stage_times(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """How often and how fast leads move from one stage to another.

    A lead's changes count in order of ``changed_at``, then ``change_id``; one
    without a stage, or to the stage that the lead is in already, is no move.
    """
    steps = changes.filter(present(F.col("stage"))).join(
        leads.filter(F.col("deleted_at").isNull()).select("lead_id"), "lead_id", "left_semi")
    by_time = Window.partitionBy("lead_id").orderBy("changed_at", "change_id")
    entered = steps.withColumn("before", F.lag("stage").over(by_time)).filter(~F.col("stage").eqNullSafe(F.col("before")))
    moves = entered.select(
        "lead_id", F.lag("stage").over(by_time).alias("from_stage"), F.col("stage").alias("to_stage"),
        ((F.col("changed_at") - F.lag("changed_at").over(by_time)) / 86_400_000.0).alias("days")).filter(F.col("from_stage").isNotNull())
    return moves.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("lead_id").alias("leads"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"))


def funnel_history(leads: DataFrame, changes: DataFrame, window: ReportWindow) -> DataFrame:
    """How many leads stood in each stage at the end of every day of ``window``,
    and how many entered and left it since the day before.

    Deleted leads don't count.  A lead stands in the stage of its last change,
    by ``changed_at``, then ``change_id``; what happens within a day doesn't
    show.  Stages and days without leads have rows too.  Only moves are summed
    up, so a lead costs one row for each day it moves, not for each day it stands.
    """
    steps = changes.filter(present(F.col("stage"))).join(
        leads.filter(F.col("deleted_at").isNull()).select("lead_id"), "lead_id", "left_semi")
    # All earlier changes belong to the day before the first, from which the count starts.
    eve = F.date_sub(F.lit(window.start_date), 1)
    ends = steps.groupBy("lead_id", F.greatest(common.day_of_millis("changed_at"), eve).alias("day")).agg(
        F.max_by("stage", F.struct("changed_at", "change_id")).alias("stage"))
    moves = ends.withColumn("before", F.lag("stage").over(Window.partitionBy("lead_id").orderBy("day"))).filter(
        ~F.col("stage").eqNullSafe(F.col("before")))
    flows = moves.select("day", F.inline(F.array(
        F.struct("stage", F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("before").alias("stage"), F.lit(0).alias("came"), F.lit(1).alias("went")))))
    daily = flows.groupBy("day", "stage").agg(F.sum("came").alias("entered"), F.sum("went").alias("exited"))
    days = steps.select("stage").distinct().withColumn("day", F.explode(F.sequence(eve, F.lit(window.end_date))))
    filled = days.join(daily, ["day", "stage"], "left").fillna(0, ["entered", "exited"])
    standing = F.sum(F.col("entered") - F.col("exited")).over(Window.partitionBy("stage").orderBy("day"))
    return filled.select("day", "stage", standing.alias("n"), "entered", "exited").filter(F.col("day") > eve)


# ---- (spark, data_dir) entry points --------------------------------------------------------

def _leads(spark, data_dir, window):
    return common.crm_leads(spark, data_dir, window)


def crm_funnel_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per current pipeline stage."""
    return crm_funnel(_leads(spark, data_dir, window))


def segment_distribution_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads by product, environment, property type, loss reason and city, labelled, with shares of the largest."""
    return segment_distribution(_leads(spark, data_dir, window))


def funnel_stage_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long CRM leads take from one funnel stage to the next, over all time."""
    return funnel_stage_times(common.table(spark, data_dir, "crm_leads"), common.table(spark, data_dir, "crm_stage_changes"))


def funnel_history_query(spark: SparkSession, data_dir: str, window: ReportWindow = HALF_YEAR) -> DataFrame:
    """CRM leads standing in each funnel stage at the end of every day of the window."""
    return funnel_history(common.table(spark, data_dir, "crm_leads"), common.table(spark, data_dir, "crm_stage_changes"), window)


def crm_deal_value_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Quoted value still pending and value won among CRM leads of the window."""
    return crm_deal_value(_leads(spark, data_dir, window))


def crm_by_product_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window and their won value per product of interest."""
    return crm_by_product(_leads(spark, data_dir, window))


def crm_by_environment_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per environment type."""
    return crm_by_environment(_leads(spark, data_dir, window))


def crm_by_property_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per property type."""
    return crm_by_property(_leads(spark, data_dir, window))


def crm_loss_reasons_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Lost CRM leads of the window per loss reason."""
    return crm_loss_reasons(_leads(spark, data_dir, window))


def crm_by_state_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per state code."""
    return crm_by_state(_leads(spark, data_dir, window))


def crm_top_cities_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The cities with the most CRM leads in the window, keyed with their state."""
    return crm_top_cities(_leads(spark, data_dir, window))


def crm_totals_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Total, currently qualified and currently won CRM leads of the window."""
    return crm_totals(_leads(spark, data_dir, window))


def crm_daily_leads_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per UTC day of first contact."""
    return crm_daily_leads(_leads(spark, data_dir, window))


def lead_attribution_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every CRM lead of the window with its effective origin: its web session's channel overrides the stored
    origin."""
    return attributed_leads(spark, data_dir, window)


def leads_by_origin_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CRM leads of the window per effective origin."""
    return leads_by_origin(attributed_leads(spark, data_dir, window))


def revenue_by_origin_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Won revenue and won leads of the window per effective origin."""
    return revenue_by_origin(attributed_leads(spark, data_dir, window))


def attribution_coverage_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """How many CRM leads of the window got a channel from a web session, and how many web refs were seen."""
    return attribution_coverage(attributed_leads(spark, data_dir, window))


def revenue_rollup_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Won revenue by origin with a paid subtotal, an other-origins subtotal and a grand total."""
    return revenue_rollup(revenue_by_origin(attributed_leads(spark, data_dir, window)))


def origin_revenue_table_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Won leads and value per labelled origin, paid traffic first, with both subtotals and the total."""
    return origin_revenue_table(revenue_rollup_query(spark, data_dir, window))


def stage_distribution_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The five pipeline stages, zero-filled and labelled, with each stage's share of the largest."""
    return stage_distribution(crm_funnel(_leads(spark, data_dir, window)))


def state_distribution_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """All 27 state codes, zero-filled and labelled, with each state's share of the busiest."""
    return state_distribution(crm_by_state(_leads(spark, data_dir, window)))


def lead_to_sale_by_origin_query(spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Leads, wins, win rate and won value per effective origin of the window's CRM leads."""
    return lead_to_sale_by_origin(attributed_leads(spark, data_dir, window))
