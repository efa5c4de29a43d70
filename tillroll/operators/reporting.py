"""Report datasets: executive summary, KPI cards, narrative payloads and HTML.

Each report is keyed by ``report_key``. The single company-wide report uses
the key ``'all'``; per-region or per-store reports add that key to the input
rows first. Lists inside a payload come from bounded inputs (top five
stores, ten at-risk customers, one row per tier or band), so gathering them
with ``collect_list`` stays small.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import days_idle, pct
from tillroll.operators import customers as C
from tillroll.operators import sales as S

# Chart files of a report, in display order, with their titles and the
# keyword that introduces each chart's line in the narrative's commentary.
CHARTS = [
    ("01_monthly_revenue.png", "Monthly Revenue Trend", "Monthly Revenue Trend"),
    ("02_category_revenue.png", "Revenue by Category", "Revenue by Category"),
    ("03_membership_tiers.png", "Membership Tier Analysis", "Membership Tier"),
    ("04_customer_activity.png", "Customer Engagement Status", "Customer Engagement"),
    ("05_store_performance.png", "Store Performance", "Store Performance"),
    ("06_revenue_concentration.png", "Revenue Concentration", "Revenue Concentration"),
    ("07_seasonality.png", "Seasonality Index", "Seasonality"),
]

COMMENTARY_MARKER = "Chart Commentary"
NO_INSIGHT_TEXT = "No AI insights available."


# --------------------------------------------------------------------------
# Executive summary and KPI cards
# --------------------------------------------------------------------------

def exec_summary(sales: DataFrame, cust: DataFrame, as_of, base_year: int, year: int,
                 premium_tier: str, by: Sequence[str] = (), run_ts=None,
                 with_timestamp: bool = True) -> DataFrame:
    """One row per key: revenue totals, customers, mean value, premium share, activity.

    One scan and one aggregate per table; the two results are joined on the
    key (a one-row cross join for the company-wide summary).
    """
    s = sales.groupBy(*by).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(F.year("month") == year, F.col("revenue"))).alias(f"revenue_{year}"),
        F.sum(F.when(F.year("month") == base_year, F.col("revenue"))).alias(f"revenue_{base_year}"))
    idle = days_idle(as_of)
    c = cust.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("lifetime_spend").alias("avg_ltv"),
        pct(F.sum(F.when(F.col("membership_tier") == premium_tier, F.col("lifetime_spend"))),
            F.sum("lifetime_spend")).alias("premium_revenue_pct"),
        F.count_if(idle <= 30).alias("active_customers"),
        F.count_if(idle > 90).alias("at_risk_customers"))
    if by:
        out = s.join(c, on=list(by), how="full")
        out = out.select(*by, *[F.coalesce(F.col(x), F.lit(0)).alias(x) if x in (
            "total_customers", "active_customers", "at_risk_customers") else F.col(x)
            for x in out.columns if x not in by])
    else:
        # both sides are one-row global aggregates
        out = s.crossJoin(c)
    if with_timestamp:
        ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
        out = out.withColumn("report_generated_at", ts)
    return out


def _money(value: Column, scale: float, suffix: str) -> Column:
    return F.concat(F.lit("$"), F.format_string("%.1f", value / F.lit(scale)), F.lit(suffix))


def _count_text(c: str) -> Column:
    return F.format_number(F.col(c), 0)


def kpi_cards(summary: DataFrame, base_year: int, year: int, premium_label: str = "Elite",
              by: Sequence[str] = ()) -> DataFrame:
    """The seven headline cards of a report as ``(card, label, value)`` rows.

    Growth compares whole calendar-year totals, however many months each
    holds. Counts use thousands separators; a NULL input shows ``N/A``.
    """
    old, new = F.col(f"revenue_{base_year}"), F.col(f"revenue_{year}")
    growth = pct(new - old, old)
    cards = [
        ("Total Revenue", _money(F.col("total_revenue"), 1e6, "M")),
        ("YoY Growth", F.concat(F.format_string("%+.1f", growth), F.lit("%"))),
        ("Total Customers", _count_text("total_customers")),
        ("Avg Lifetime Value", _money(F.col("avg_ltv"), 1e3, "K")),
        (f"{premium_label} Revenue %", F.concat(F.format_string("%.1f", F.col("premium_revenue_pct")), F.lit("%"))),
        ("Active Customers (30d)", _count_text("active_customers")),
        ("At-Risk Customers", _count_text("at_risk_customers")),
    ]
    inputs = [F.col("total_revenue"), growth, F.col("total_customers"), F.col("avg_ltv"),
              F.col("premium_revenue_pct"), F.col("active_customers"), F.col("at_risk_customers")]
    structs = [F.struct(F.lit(i + 1).alias("card"), F.lit(label).alias("label"),
                        F.when(src.isNull(), F.lit("N/A")).otherwise(value).alias("value"))
               for i, ((label, value), src) in enumerate(zip(cards, inputs))]
    return (summary.select(*by, F.explode(F.array(*structs)).alias("c"))
            .select(*by, F.col("c.card").cast("int").alias("card"), "c.label", "c.value"))


# --------------------------------------------------------------------------
# Narrative payload and prompt
# --------------------------------------------------------------------------

def _ordered_list(df: DataFrame, by: Sequence[str], order: list[Column], fields: list[Column],
                  name: str) -> DataFrame:
    """Gather bounded rows per key into an ordered JSON-ready list of structs."""
    keyed = df.select(*by, F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("_o"),
                      F.struct(*fields).alias("_v"))
    return (keyed.groupBy(*by)
            .agg(F.sort_array(F.collect_list(F.struct("_o", "_v"))).alias("_l"))
            .select(*by, F.transform("_l", lambda x: x["_v"]).alias(name)))


def analysis_payload(sales: DataFrame, cust: DataFrame, as_of, base_year: int, year: int,
                     premium_tier: str, by: Sequence[str] = ()) -> DataFrame:
    """One JSON document per report key for the narrative prompt, computed from the base tables.

    See :func:`summary_payload`. The company-wide report has key ``'all'``.
    """
    if by:
        summary = exec_summary(sales, cust, as_of, base_year, year, premium_tier, by=by, with_timestamp=False)
    else:
        # A summary without a key has its row also where the tables are empty.
        summary = exec_summary(sales, cust, as_of, base_year, year, premium_tier, with_timestamp=False)
        summary, sales, cust = (d.withColumn("report_key", F.lit("all")) for d in (summary, sales, cust))
        by = ["report_key"]
    return summary_payload({
        "exec_summary": summary,
        "store_performance_summary": S.store_performance(sales, by=by),
        "category_performance_summary": S.category_performance(sales, by=by),
        "customer_tier_summary": C.tier_summary(cust, by=by),
        "customer_activity_summary": C.activity_status(cust, as_of, by=by),
        "high_value_at_risk_customers": C.high_value_at_risk(cust, as_of, k=10, by=by),
        "seasonality_index": S.seasonality_index(sales, by=by),
    }, by)


def summary_payload(summaries: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """The narrative's JSON document of each report key, from summary tables that have the columns ``by``.

    Holds the executive summary numbers plus ordered lists: top and bottom
    five stores, categories, tiers, activity bands, ten at-risk customers and
    the seasonality index.
    """
    key = list(by)
    summ = summaries["exec_summary"].drop("report_generated_at")
    summ = summ.select(*key, F.struct(*[c for c in summ.columns if c not in key]).alias("executive_summary"))

    ranked = summaries["store_performance_summary"].withColumn(
        "_p", F.row_number().over(Window.partitionBy(*key).orderBy(
            F.col("total_revenue").desc_nulls_last(), "store_id")))
    ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    store_fields = [F.col("store_id"), F.col("total_revenue").alias("revenue"), F.col("revenue_rank").alias("rank")]
    top = _ordered_list(ranked.filter(F.col("_p") <= 5), key, [F.col("_p")], store_fields, "top_stores")
    bottom = _ordered_list(ranked.filter(F.col("_p") > F.col("_n") - 5), key, [F.col("_p")], store_fields,
                           "bottom_stores")
    categories = _ordered_list(
        summaries["category_performance_summary"], key,
        [F.col("total_revenue").isNull(), -F.coalesce(F.col("total_revenue"), F.lit(0.0)), F.col("category")],
        [F.col("category"), F.col("total_revenue").alias("revenue"), F.col("revenue_share_pct").alias("share_pct")],
        "categories")
    tiers = _ordered_list(
        summaries["customer_tier_summary"], key,
        [F.col("total_spend").isNull(), -F.coalesce(F.col("total_spend"), F.lit(0.0)), F.col("membership_tier")],
        [F.col("membership_tier").alias("tier"), F.col("customer_count").alias("customers"),
         F.col("pct_of_customers").alias("pct_customers"), F.col("pct_of_revenue").alias("revenue_pct"),
         F.col("avg_lifetime_spend").alias("avg_ltv")], "customer_tiers")
    act = _ordered_list(
        summaries["customer_activity_summary"], key, [F.col("activity_status")],
        [F.col("activity_status").alias("status"), F.col("customers"), F.col("pct"),
         F.col("total_value_at_risk").alias("value_at_risk")], "customer_activity")
    risk = _ordered_list(
        summaries["high_value_at_risk_customers"], key, [-F.col("lifetime_spend"), F.col("customer_id")],
        [F.col("customer_id"), F.concat("first_name", F.lit(" "), "last_name").alias("name"),
         F.col("membership_tier").alias("tier"), F.col("lifetime_spend").alias("ltv"),
         F.col("days_since_visit").alias("days_inactive")], "high_value_at_risk")
    risk = risk.withColumn("high_value_at_risk", F.slice("high_value_at_risk", 1, 10))
    season = _ordered_list(
        summaries["seasonality_index"], key, [F.col("month_num")],
        [F.col("month_num").alias("month"), F.col("seasonality_index").alias("index")], "seasonality")

    out = summ
    for part in (top, bottom, categories, tiers, act, risk, season):
        out = out.join(part, on=key, how="left")
    lists = ["top_stores", "bottom_stores", "categories", "customer_tiers", "customer_activity",
             "high_value_at_risk", "seasonality"]
    doc = F.struct("executive_summary", *[F.coalesce(F.col(x), F.array()).alias(x) for x in lists])
    return out.select(*key, F.to_json(doc, {"ignoreNullFields": "false"}).alias("payload"))


PROMPT_HEAD = (
    "You are a retail analytics advisor writing for the executive team. "
    "Below is this period's analysis data as JSON.\n\n"
)
PROMPT_TAIL = (
    "\n\nWrite a concise executive report in Markdown with these seven sections: "
    "1. Executive Summary; 2. Key Highlights; 3. Areas of Concern; 4. Action Items; "
    "5. Strategic Recommendations; 6. Risk Assessment; 7. Chart Commentary.\n"
    "Under a heading named 'Chart Commentary', write exactly one line per chart in the form "
    "'**Title:** text', using these titles: " + ", ".join(t for _, t, _ in CHARTS) + ".\n"
    "Quote figures from the data; do not invent numbers."
)


def build_prompts(payloads: DataFrame, head: str = PROMPT_HEAD, tail: str = PROMPT_TAIL) -> DataFrame:
    """Wrap each key's payload in the narrative prompt."""
    return payloads.select(
        "report_key",
        F.concat(F.lit(head), F.col("payload"), F.lit(tail)).alias("prompt"),
        F.length("payload").cast("int").alias("payload_chars"))


# --------------------------------------------------------------------------
# Narrative history
# --------------------------------------------------------------------------

def latest_insight(history: DataFrame, keys: DataFrame, run_ts=None) -> DataFrame:
    """Newest narrative per report key, with a placeholder for keys with none.

    The newest row is the greatest ``generated_at``, ties to the largest
    ``run_id``; ``max_by`` keeps this a partial aggregate, so a key with a
    huge history is reduced on the map side.
    """
    newest = (history.groupBy("report_key")
              .agg(F.max_by(F.struct("run_id", "insights", "model_used", "generated_at"),
                            F.struct("generated_at", "run_id")).alias("h"))
              .select("report_key", "h.*"))
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    all_keys = keys.select("report_key").unionByName(history.select("report_key")).distinct()
    j = all_keys.join(newest, on="report_key", how="left")
    has = F.col("generated_at").isNotNull()
    return j.select(
        "report_key", "run_id",
        F.when(has, F.col("insights")).otherwise(F.lit(NO_INSIGHT_TEXT)).alias("insights"),
        F.when(has, F.col("model_used")).otherwise(F.lit("N/A")).alias("model_used"),
        F.when(has, F.col("generated_at")).otherwise(ts).alias("generated_at"))


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _comment_after(section: Column, keyword: str) -> Column:
    """The text behind the first bold label that starts with ``keyword`` and ends in a colon, up to the next bold word.

    NULL without such a label, or where only white space follows it.
    """
    label = F.lit(rf"(?i)\*\*\Q{keyword}\E[^:]*:\*\*")
    behind = _trim_ws(F.element_at(F.split(section, label, 2), 2))
    # Text that begins with a bold word isn't empty: its first character belongs to the comment.
    comment = F.concat(F.substring(behind, 1, 1), F.element_at(F.split(F.substr(behind, F.lit(2)), F.lit(r"\*\*(?=\p{L})"), 2), 1))
    return F.when(F.size(F.split(section, label, 2)) == 2, F.nullif(comment, F.lit("")))


def extract_commentary(runs: DataFrame, text_col: str = "insights",
                       charts: Sequence[tuple[str, str, str]] = tuple(CHARTS),
                       id_cols: Sequence[str] = ("run_id", "report_key")) -> DataFrame:
    """Per narrative and chart, the commentary line after the commentary marker.

    The section starts after the first case-sensitive marker. The comment on a
    chart follows the bold label that names it (case ignored) and ends at the
    next bold word or with the section. It is trimmed and newline runs become
    one space. Without a label or text behind it there is no row.
    """
    txt = F.col(text_col)
    section = F.substr(txt, F.instr(txt, F.lit(COMMENTARY_MARKER)) + F.lit(len(COMMENTARY_MARKER)))
    found = F.array(*[F.struct(F.lit(f).alias("file_name"), _comment_after(F.col("_section"), kw).alias("text"))
                      for f, _, kw in charts])
    return (runs.filter(F.instr(txt, F.lit(COMMENTARY_MARKER)) > 0)
            .select(*id_cols, section.alias("_section"))
            .select(*id_cols, F.explode(found).alias("_p"))
            .filter(F.col("_p.text").isNotNull())
            .select(*id_cols, F.col("_p.file_name").alias("file_name"),
                    _trim_ws(F.regexp_replace(_trim_ws(F.col("_p.text")), r"\n+", " ")).alias("commentary")))


# --------------------------------------------------------------------------
# Images and HTML
# --------------------------------------------------------------------------

IMAGE_REF = r"!\[([^\]]*)\]\(([^)]+)\)"


def png_data_uri(content: Column, mime: Column | None = None) -> Column:
    """``data:image/png;base64,...`` (or another image type) on one line, standard padded base64."""
    kind = F.lit("image/png") if mime is None else F.coalesce(mime, F.lit("image/png"))
    return F.concat(F.lit("data:"), kind, F.lit(";base64,"), F.regexp_replace(F.base64(content), r"[\r\n]", ""))


def inline_images(docs: DataFrame, assets: DataFrame) -> DataFrame:
    """Replace Markdown image references with data URIs of matching assets.

    A document is split into its text pieces and its references (same regex,
    left to right, no overlap); each reference is looked up by exact path
    with an equi-join, and the pieces are put back in order. References
    without an asset stay byte for byte and are counted as unresolved.
    """
    parts = docs.select(
        "doc_id",
        F.split(F.col("markdown"), IMAGE_REF, -1).alias("_text"),
        F.regexp_extract_all(F.col("markdown"), F.lit(IMAGE_REF), 0).alias("_refs"))
    refs = parts.select("doc_id", F.posexplode("_refs").alias("_i", "_ref")).select(
        "doc_id", "_i", "_ref",
        F.regexp_extract("_ref", IMAGE_REF, 1).alias("_alt"),
        F.regexp_extract("_ref", IMAGE_REF, 2).alias("_path"))
    found = refs.join(assets.select(F.col("asset_path").alias("_path"), F.col("content")),
                      on="_path", how="left")
    hit = F.col("content").isNotNull()
    replaced = found.select(
        "doc_id", "_i", hit.alias("_hit"),
        F.when(hit, F.concat(F.lit("!["), F.col("_alt"), F.lit("]("), png_data_uri(F.col("content")), F.lit(")")))
        .otherwise(F.col("_ref")).alias("_out"))
    per_doc = (replaced.groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("_i", "_out"))).alias("_reps"),
                    F.count_if("_hit").cast("int").alias("inlined"),
                    F.count_if(~F.col("_hit")).cast("int").alias("unresolved")))
    j = parts.join(per_doc, on="doc_id", how="left")
    reps = F.coalesce(F.col("_reps"), F.array())
    body = F.array_join(F.zip_with(
        F.col("_text"), F.concat(F.transform(reps, lambda r: r["_out"]), F.array(F.lit(""))),
        lambda t, r: F.concat(t, F.coalesce(r, F.lit("")))), "")
    return j.select("doc_id", body.alias("markdown"),
                    F.coalesce(F.col("inlined"), F.lit(0)).alias("inlined"),
                    F.coalesce(F.col("unresolved"), F.lit(0)).alias("unresolved"))


def html_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def assemble_reports(cards: DataFrame, insights: DataFrame, commentary: DataFrame,
                     assets: DataFrame, title: str = "Executive Report") -> DataFrame:
    """One HTML document per report key.

    ``cards``: the seven ``(card, label, value)`` rows shared by every
    report. ``insights``: one row per key with ``run_id`` and ``insights``.
    ``commentary``: ``(run_id, file_name, commentary)``. ``assets``:
    ``(asset_path, content)`` and optionally ``mime`` (PNG when absent); a
    key's chart is the asset at ``reports/<key>/<file>``. Charts appear in fixed order; a missing chart
    shows a placeholder and has no commentary.
    """
    spark = insights.sparkSession
    card_html = (cards.orderBy("card").groupBy()
                 .agg(F.array_join(F.transform(
                     F.sort_array(F.collect_list(F.struct("card", "label", "value"))),
                     lambda c: F.concat(F.lit('<div class="kpi"><div class="kpi-value">'), html_escape(c["value"]),
                                        F.lit('</div><div class="kpi-label">'), html_escape(c["label"]),
                                        F.lit("</div></div>"))), "").alias("_cards")))
    chart_rows = spark.createDataFrame([(i + 1, f, t) for i, (f, t, _) in enumerate(CHARTS)],
                                       "ord int, file_name string, title string")
    # each report key gets the seven fixed chart slots
    slots = (insights.select("report_key", "run_id").crossJoin(F.broadcast(chart_rows))
             .withColumn("asset_path", F.concat(F.lit("reports/"), F.col("report_key"), F.lit("/"),
                                                F.col("file_name"))))
    if "mime" not in assets.columns:
        assets = assets.withColumn("mime", F.lit("image/png"))
    slots = (slots.join(assets.select("asset_path", "content", "mime"), on="asset_path", how="left")
             .join(commentary.select("run_id", "file_name", "commentary"),
                   on=["run_id", "file_name"], how="left"))
    has_img = F.col("content").isNotNull()
    has_comment = has_img & F.col("commentary").isNotNull()
    fragment = F.when(
        has_img,
        F.concat(F.lit('<div class="chart"><h3>'), html_escape(F.col("title")), F.lit('</h3><img src="'),
                 png_data_uri(F.col("content"), F.col("mime")), F.lit('" alt="'), html_escape(F.col("title")),
                 F.lit('"/>'),
                 F.when(has_comment, F.concat(F.lit('<p class="commentary">'), html_escape(F.col("commentary")),
                                              F.lit("</p>"))).otherwise(F.lit("")),
                 F.lit("</div>"))
    ).otherwise(F.concat(F.lit('<div class="chart missing">'), html_escape(F.col("title")),
                         F.lit(" (chart not available)</div>")))
    charts = (slots.groupBy("report_key")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ord", fragment.alias("f")))),
                                            lambda s: s["f"]), "").alias("_charts"),
                   F.count_if(has_img).cast("int").alias("charts_embedded"),
                   F.count_if(~has_img).cast("int").alias("charts_missing"),
                   F.count_if(has_comment).cast("int").alias("comments")))
    narrative = F.replace(html_escape(F.coalesce(F.col("insights"), F.lit(""))), F.lit("\n"), F.lit("<br>"))
    doc = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>"), F.lit(title), F.lit(" - "),
        html_escape(F.col("report_key")), F.lit("</title></head><body><h1>"), F.lit(title), F.lit(": "),
        html_escape(F.col("report_key")), F.lit('</h1><section class="kpis">'), F.col("_cards"),
        F.lit('</section><section class="insights"><h2>Insights</h2><div>'), narrative,
        F.lit('</div></section><section class="charts"><h2>Charts</h2>'), F.col("_charts"),
        F.lit("</section></body></html>"))
    # card_html is a single row shared by every report
    return (insights.join(charts, on="report_key", how="left").crossJoin(card_html)
            .select("report_key", doc.alias("html"), "charts_embedded", "charts_missing", "comments"))


def run_timestamp() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)
