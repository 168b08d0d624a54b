"""User visit log: validation, typed action table, category / session / page analyses.

A raw line holds 13 ``_``-separated fields: date, user_id, session_id, page_id, action_time,
search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
pay_category_ids, pay_product_ids, city_id.  ``null`` marks a missing keyword or list and
``-1`` a missing click.

Plan shape: the log is scanned once; validation and typing are built-in expressions in one
code-generated stage; repeated deliveries collapse in one hash aggregate on the line text
(map-side partial aggregation, so even a line repeated a billion times moves once per map
task); category counts aggregate to at most one row per category per task before the
shuffle; rankings are TakeOrderedAndProject or a partial WindowGroupLimit; the top-ten list
is joined by broadcast, its size being fixed by the limit.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import field, matches, parse_utc_timestamp, split_keep_empty, strip_one_cr, utc_day
from loomstat.operators.positional import row_index
from loomstat.operators.relational import subtract_rows
from loomstat.operators.ranking import top_k, top_n_per_group
from loomstat.operators.sampling import poisson_sample
from loomstat.operators.sequence import step_counts, steps_and_visits
from loomstat.session import run_dir
from loomstat.sources.quarantine import read_part
from loomstat.sources.tables import read_table

FIELD_COUNT = 13
ACTION_COLUMNS = ["record_id", "date", "user_id", "session_id", "page_id", "action_time",
                  "search_keyword", "click_category_id", "click_product_id", "order_category_ids",
                  "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id"]
SESSIONS_TYPE = "array<struct<session_id:string,click_count:bigint>>"
MAX_MATRIX_CATEGORIES = 10000


# ---------------------------------------------------------------------------------------------
# Validation and typing
# ---------------------------------------------------------------------------------------------

def _fields(text: Column) -> Column:
    return split_keep_empty(text, "_")


# One anchored pattern checks the field count (exactly 12 separators) and every field's shape:
# date, user, session, page, time, keyword, two click ids, four id lists, city.  Month, day,
# hour, minute and second ranges are in the pattern; only the day of the month against the
# month's length is left to a calendar parse.
_DATE = "[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_TIME = _DATE + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LIST = "(?:null|[0-9]+(?:,[0-9]+)*)"
_CLICK = "(?:-1|[0-9]+)"
LINE_SHAPE = ("^" + "_".join([_DATE, "[0-9]+", "[^_]+", "[0-9]+", _TIME, "[^_]*", _CLICK, _CLICK,
                              _LIST, _LIST, _LIST, _LIST, "[0-9]+"]) + r"\z")


def _nth_field(text: Column, i: int) -> Column:
    """Field i (0-based) by substring search, without building the field array."""
    return F.substring_index(F.substring_index(text, "_", i + 1), "_", -1)


def _separators(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("_"), F.lit("")))


def _real_day(date_text: Column) -> Column:
    """Days 1-28 exist in every month; later days need a calendar check."""
    return (F.substring(date_text, 9, 2) <= "28") | F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()


def tag_action_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``record_id, line, text, reason`` (plus the ``keep`` columns): text has one trailing CR
    removed; reason is NULL for an accepted line, else ``field_count`` or ``bad_value``.

    The checks are one regular expression plus calendar checks of two dates, so they stay
    cheap even when the optimizer moves them into the scan's filter.
    """
    text = strip_one_cr(F.col("line"))
    valid = (matches(text, LINE_SHAPE) & _real_day(F.substring(text, 1, 10))
             & _real_day(F.substring(_nth_field(text, 4), 1, 10)))
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(_separators(text) != FIELD_COUNT - 1, F.lit("field_count"))
              .otherwise(F.lit("bad_value")))
    return raw.select("record_id", "line", text.alias("text"), reason.alias("reason"), *keep)


def _list(c: Column) -> Column:
    return F.when(c == "null", F.lit(None).cast("array<string>")).otherwise(F.split(c, ",", -1))


def typed_columns(text: Column) -> list[Column]:
    """The 13 typed action columns of an accepted line's text."""
    f = _fields(text)
    return [
        F.try_to_date(field(f, 0), "yyyy-MM-dd").alias("date"),
        field(f, 1).alias("user_id"),
        field(f, 2).alias("session_id"),
        field(f, 3).alias("page_id"),
        parse_utc_timestamp(field(f, 4)).alias("action_time"),
        F.nullif(field(f, 5), F.lit("null")).alias("search_keyword"),
        F.nullif(field(f, 6), F.lit("-1")).alias("click_category_id"),
        F.nullif(field(f, 7), F.lit("-1")).alias("click_product_id"),
        _list(field(f, 8)).alias("order_category_ids"),
        _list(field(f, 9)).alias("order_product_ids"),
        _list(field(f, 10)).alias("pay_category_ids"),
        _list(field(f, 11)).alias("pay_product_ids"),
        field(f, 12).alias("city_id"),
    ]


def typed_actions(raw: DataFrame) -> DataFrame:
    """Kept actions: accepted lines, identical texts once under their smallest record_id."""
    accepted = tag_action_lines(raw).where(F.col("reason").isNull())
    kept = accepted.groupBy("text").agg(F.min("record_id").alias("record_id"))
    return kept.select("record_id", *typed_columns(F.col("text")))


def load_actions(spark: SparkSession, folder: str) -> DataFrame:
    return typed_actions(read_table(spark, folder, "action_log"))


# ---------------------------------------------------------------------------------------------
# Ingest job: typed table + quarantine + side metrics, in one scan and one job
# ---------------------------------------------------------------------------------------------

@dataclass
class IngestResult:
    typed_path: str
    quarantine_path: str
    counts: dict


def run_action_ingest(raw: DataFrame, out: str) -> IngestResult:
    """Write the typed action table and the quarantine of rejected lines under ``out``.

    Rejected lines keep their own record_id as grouping key, accepted lines group by text, so
    one aggregation de-duplicates and one write (partitioned by status) stores both outputs.
    Counts are gathered by observation while the job runs.
    """
    seen = Observation("action_log_seen")
    written = Observation("action_log_written")
    tagged = tag_action_lines(raw).observe(
        seen,
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("reason") == "field_count").alias("rejected_field_count"),
        F.count_if(F.col("reason") == "bad_value").alias("rejected_bad_value"))
    accepted = F.col("reason").isNull()
    grouped = (tagged
               .groupBy(F.when(accepted, F.col("text")).alias("_text"),
                        F.when(~accepted, F.col("record_id")).alias("_rid"),
                        F.when(~accepted, F.col("line")).alias("line"), "reason")
               .agg(F.min("record_id").alias("record_id")))
    is_kept = F.col("reason").isNull()
    rows = grouped.select(
        F.col("record_id"),
        *typed_columns(F.col("_text")),
        F.col("line"),
        F.col("reason"),
        F.when(is_kept, F.lit("kept")).otherwise(F.lit("rejected")).alias("status"))
    rows = rows.observe(written, F.count_if(F.col("status") == "kept").alias("kept_lines"))
    rows.write.partitionBy("status").mode("errorifexists").parquet(out)
    # Spark skips the observed steps of an empty input.
    s, w = (Counter(), Counter()) if raw.isEmpty() else (seen.get, written.get)
    accepted_n = s["total_lines"] - s["rejected_field_count"] - s["rejected_bad_value"]
    counts = {
        "total_lines": s["total_lines"],
        "rejected_field_count": s["rejected_field_count"],
        "rejected_bad_value": s["rejected_bad_value"],
        "duplicate_lines": accepted_n - w["kept_lines"],
        "kept_lines": w["kept_lines"],
    }
    return IngestResult(f"{out}/status=kept", f"{out}/status=rejected", counts)


def ingested_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job once and read back the typed table it wrote.

    Analyses that use the actions more than once read this columnar table, so the raw log is
    scanned and parsed a single time.
    """
    raw = read_table(spark, folder, "action_log")
    result = run_action_ingest(raw, run_dir(spark, "action_ingest"))
    return read_part(spark, result.typed_path, ACTION_COLUMNS, typed_actions(raw))


def ingest_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated action table, as written by the ingest job."""
    return ingested_actions(spark, folder)


def action_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of the ingest job with record_id, line and reason."""
    raw = read_table(spark, folder, "action_log")
    result = run_action_ingest(raw, run_dir(spark, "action_ingest"))
    return read_part(spark, result.quarantine_path, ["record_id", "line", "reason"],
                      tag_action_lines(raw))


METRIC_ORDER = ["total_lines", "rejected_field_count", "rejected_bad_value", "duplicate_lines", "kept_lines"]


def action_log_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts by validation outcome, observed while the ingest job runs."""
    raw = read_table(spark, folder, "action_log")
    result = run_action_ingest(raw, run_dir(spark, "action_ingest"))
    return spark.createDataFrame([(m, int(result.counts[m])) for m in METRIC_ORDER],
                                 "metric string, line_count bigint")


# ---------------------------------------------------------------------------------------------
# Category analyses
# ---------------------------------------------------------------------------------------------

CLICK, ORDER, PAY = 0, 1, 2


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in one pass.

    Each line contributes its click category plus every element of its order and pay lists
    (repeats count again); one line can add to all three.
    """
    def tagged(ids: Column, kind: int) -> Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<string>")),
                           lambda c: F.struct(c.alias("c"), F.lit(kind).alias("k")))

    click = F.when(F.col("click_category_id").isNotNull(), F.array(F.col("click_category_id"))) \
        .otherwise(F.array().cast("array<string>"))
    events = actions.select(F.explode(F.concat(tagged(click, CLICK),
                                               tagged(F.col("order_category_ids"), ORDER),
                                               tagged(F.col("pay_category_ids"), PAY))).alias("e"))
    return (events.groupBy(F.col("e.c").alias("category_id"))
            .agg(F.count_if(F.col("e.k") == CLICK).cast("bigint").alias("click_count"),
                 F.count_if(F.col("e.k") == ORDER).cast("bigint").alias("order_count"),
                 F.count_if(F.col("e.k") == PAY).cast("bigint").alias("pay_count")))


def rank_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """Lexicographic ranking by clicks, orders, payments (descending), then id as a string."""
    return top_k(counts, [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                          F.asc("category_id")], k)


def top_sessions(actions: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Per top category, the n sessions with most clicks on it; ties to the smaller session id."""
    clicks = (actions.where(F.col("click_category_id").isNotNull())
              .select(F.col("click_category_id").alias("category_id"), "session_id")
              .join(F.broadcast(top.select("category_id")), "category_id", "left_semi"))
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    return top_n_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc("session_id")], n)


def nest_sessions(top: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per top category with its ordered session list (empty when it has no clicks)."""
    lists = flat.groupBy("category_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("click_count")).alias("neg"), "session_id",
                                             "click_count"))).alias("_s"))
    lists = lists.select("category_id", F.transform("_s", lambda x: F.struct(
        x["session_id"].alias("session_id"), x["click_count"].alias("click_count"))).alias("sessions"))
    return (top.select("category_id").join(F.broadcast(lists), "category_id", "left")
            .select("category_id", F.coalesce("sessions", F.array().cast(SESSIONS_TYPE)).alias("sessions")))


def actions_in_top_categories(actions: DataFrame, top: DataFrame) -> DataFrame:
    return (actions.join(F.broadcast(top.select(F.col("category_id").alias("click_category_id"))),
                         "click_category_id", "left_semi")
            .select("record_id", "session_id", "click_category_id"))


def category_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return category_counts(load_actions(spark, folder))


def category_top10(spark: SparkSession, folder: str) -> DataFrame:
    return rank_categories(category_counts(load_actions(spark, folder)))


def category_top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    actions = ingested_actions(spark, folder)
    return top_sessions(actions, rank_categories(category_counts(actions)))


def category_top_sessions_nested(spark: SparkSession, folder: str) -> DataFrame:
    actions = ingested_actions(spark, folder)
    top = rank_categories(category_counts(actions))
    return nest_sessions(top, top_sessions(actions, top))


def top_category_actions(spark: SparkSession, folder: str) -> DataFrame:
    actions = ingested_actions(spark, folder)
    return actions_in_top_categories(actions, rank_categories(category_counts(actions)))


# ---------------------------------------------------------------------------------------------
# Users, cities
# ---------------------------------------------------------------------------------------------

def clicks_of_users_without_orders(actions: DataFrame) -> DataFrame:
    """Click lines of users with no order line, every such line kept.

    The ordering users are stored first, so that a skewed user's clicks can be split in the join.
    """
    left = actions.where(F.col("click_category_id").isNotNull()).select("record_id", "user_id")
    buyers = actions.where(F.col("order_category_ids").isNotNull()).select("user_id")
    return subtract_rows(left, buyers, ["user_id"])


def clickers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clicks_of_users_without_orders(ingested_actions(spark, folder))


def click_matrix(actions: DataFrame) -> DataFrame:
    """Click counts for every (clicked category, city) pair, zeros included.

    A pivot over the city aggregation: each map task sends at most one partial row per city.
    The category list becomes columns, so it is checked against a fixed bound.
    """
    cats = [r[0] for r in (actions.where(F.col("click_category_id").isNotNull())
                           .select("click_category_id").distinct()
                           .limit(MAX_MATRIX_CATEGORIES + 1).collect())]
    if len(cats) > MAX_MATRIX_CATEGORIES:
        raise ValueError(f"more than {MAX_MATRIX_CATEGORIES} clicked categories")
    schema = "category_id string, city_id string, click_count bigint"
    if not cats:
        return actions.sparkSession.createDataFrame([], schema)
    wide = actions.groupBy("city_id").pivot("click_category_id", cats).agg(F.count(F.lit(1)))
    long = wide.unpivot(["city_id"], [F.col(f"`{c}`") for c in cats], "category_id", "click_count")
    return long.select("category_id", "city_id",
                       F.coalesce(F.col("click_count"), F.lit(0)).cast("bigint").alias("click_count"))


def category_city_click_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return click_matrix(ingested_actions(spark, folder))


# ---------------------------------------------------------------------------------------------
# Pages and sessions
# ---------------------------------------------------------------------------------------------

SESSION_ORDER = ("action_time", "record_id")


def page_steps(actions: DataFrame) -> DataFrame:
    """Distinct (page, next page in the same session) pairs with their counts."""
    steps = step_counts(actions.select("session_id", "action_time", "record_id", "page_id"),
                        "session_id", [F.col(c) for c in SESSION_ORDER], "page_id")
    return steps.select(F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page"),
                        "step_count")


def page_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    return page_steps(load_actions(spark, folder))


def flow_steps(flows: DataFrame) -> DataFrame:
    """``flow_id, step_no, from_page, to_page`` from comma lists of pages (items trimmed)."""
    items = F.transform(F.split(F.col("path"), ",", -1), lambda x: F.trim(x))
    n = F.size(items) - 1
    pairs = F.arrays_zip(F.slice(items, 1, n).alias("a"), F.slice(items, 2, n).alias("b"))
    return (flows.select("flow_id", F.posexplode(F.when(n > 0, pairs)).alias("pos", "p"))
            .select("flow_id", (F.col("pos") + 1).cast("int").alias("step_no"),
                    F.col("p.a").alias("from_page"), F.col("p.b").alias("to_page")))


def conversion(actions: DataFrame, flows: DataFrame) -> DataFrame:
    """Per flow step a -> b: visits to a, visits to a directly followed by b, and their ratio.

    Successors are found over the whole session order before restricting to the path; steps
    and visits come from the same single pass over the actions.
    """
    steps, visits = steps_and_visits(actions.select("session_id", "action_time", "record_id", "page_id"),
                                     "session_id", [F.col(c) for c in SESSION_ORDER], "page_id")
    steps = steps.select(F.col("from_value").alias("from_page"), F.col("to_value").alias("to_page"), "step_count")
    visits = visits.select(F.col("value").alias("from_page"), F.col("rows").alias("from_visits"))
    out = (flow_steps(flows)
           .join(steps, ["from_page", "to_page"], "left")
           .join(visits, "from_page", "left"))
    fv = F.coalesce(F.col("from_visits"), F.lit(0)).cast("bigint")
    sc = F.coalesce(F.col("step_count"), F.lit(0)).cast("bigint")
    return out.select("flow_id", "step_no", "from_page", "to_page", fv.alias("from_visits"),
                      sc.alias("step_count"),
                      F.when(fv > 0, sc.cast("double") / fv).cast("double").alias("rate"))


def page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return conversion(load_actions(spark, folder), read_table(spark, folder, "page_flows"))


def session_paths(actions: DataFrame) -> DataFrame:
    """Pages of each session in time order, with action count, time span and users.

    One output row holds a whole session's page list, so a single session's list must fit in
    one row; everything else is partial-aggregated before the shuffle.
    """
    ordered = F.array_sort(F.collect_list(F.struct("action_time", "record_id", "page_id")))
    return actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.transform(ordered, lambda x: x["page_id"]).alias("pages"),
        F.count(F.lit(1)).alias("action_count"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"))


def session_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return session_paths(load_actions(spark, folder))


# ---------------------------------------------------------------------------------------------
# Raw-log utilities
# ---------------------------------------------------------------------------------------------

def action_log_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line numbered 0..n-1 in record_id order (valid or not)."""
    raw = read_table(spark, folder, "action_log").select("record_id")
    return row_index(raw, [F.col("record_id")], "line_no").select("record_id", "line_no")


def action_log_poisson_sample(spark: SparkSession, folder: str, fraction: float = 0.5,
                              seed: int = 42) -> DataFrame:
    """Each raw line repeated Poisson(fraction) times, reproducible from the seed."""
    raw = read_table(spark, folder, "action_log").select("record_id", "line")
    return poisson_sample(raw, ["record_id"], fraction, seed)


# ---------------------------------------------------------------------------------------------
# Arrival and trend reports
# ---------------------------------------------------------------------------------------------

LATE_AFTER_SECONDS = 3600


def late_arrivals(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per action date: kept lines, lines whose kept copy arrived more than the threshold after
    its action_time, and their share."""
    accepted = tag_action_lines(raw, keep=("ingested_at",)).where(F.col("reason").isNull())
    kept = accepted.groupBy("text").agg(F.min_by("ingested_at", "record_id").alias("ingested_at"))
    typed = kept.select(parse_utc_timestamp(_nth_field(F.col("text"), 4)).alias("action_time"), "ingested_at")
    lag = F.unix_micros("ingested_at") - F.unix_micros("action_time")
    return (typed.groupBy(utc_day(F.col("action_time")).alias("action_date"))
            .agg(F.count(F.lit(1)).alias("kept_lines"),
                 F.count_if(lag > late_after_seconds * 1_000_000).alias("late_lines"))
            .select("action_date", "kept_lines", "late_lines",
                    (F.col("late_lines") / F.col("kept_lines")).cast("double").alias("late_share")))


def late_action_share(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(read_table(spark, folder, "action_log"))


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category and UTC day of action_time."""
    day = actions.select(utc_day(F.col("action_time")).alias("action_date"), "click_category_id",
                         "order_category_ids", "pay_category_ids")
    events = day.select("action_date", F.explode(F.concat(
        F.transform(F.when(F.col("click_category_id").isNotNull(), F.array("click_category_id"))
                    .otherwise(F.array().cast("array<string>")), lambda c: F.struct(c.alias("c"), F.lit(CLICK).alias("k"))),
        F.transform(F.coalesce("order_category_ids", F.array().cast("array<string>")),
                    lambda c: F.struct(c.alias("c"), F.lit(ORDER).alias("k"))),
        F.transform(F.coalesce("pay_category_ids", F.array().cast("array<string>")),
                    lambda c: F.struct(c.alias("c"), F.lit(PAY).alias("k"))))).alias("e"))
    return (events.groupBy("action_date", F.col("e.c").alias("category_id"))
            .agg(F.count_if(F.col("e.k") == CLICK).cast("bigint").alias("click_count"),
                 F.count_if(F.col("e.k") == ORDER).cast("bigint").alias("order_count"),
                 F.count_if(F.col("e.k") == PAY).cast("bigint").alias("pay_count")))


def category_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return daily_category_counts(load_actions(spark, folder))
