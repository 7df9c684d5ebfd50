"""Findings: typed rows (section, rule, subject, value, value2, message) per ledger.

Each rule is a column predicate over small per-ledger aggregates (:class:`Aggregates`), so no
ledger's rows are ever collected; the sections are unions of those filtered aggregates.  The
aggregates are defined once and shared by every section, so a query plans each grouping once.
Thresholds are parameters with the usual defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of, month_key, month_name_of_number, weekday_name, whole_days
from ..sources.tables import ledger
from .anomalies import iqr_outliers
from .stats import exact_quantiles
from .summaries import recurring_charges
from .trends import momentum_from_monthly, peaks_from_monthly, shape_from_monthly, slopes_from_category_months, spikes_from_daily

BY = ["ledger_id"]
FINDING_COLUMNS = ("ledger_id", "section", "rule", "subject", "value", "value2", "message")
SECTIONS = ("spending_patterns", "category_insights", "temporal_insights", "anomaly_insights",
            "savings_opportunities", "financial_health")

# Monthly spending above which a top-3 category is called high, by category.
HIGH_SPENDING = {"Food": 300.0, "Shopping": 400.0, "Transportation": 200.0, "Utilities": 200.0,
                 "Grocery": 400.0, "Bank": 100.0}


def _rows(df: DataFrame, section: str, rule: str, cond: Column | None = None, subject: Column | None = None,
          value: Column | None = None, value2: Column | None = None, message: Column | str = "") -> DataFrame:
    if cond is not None:
        df = df.where(cond)
    msg = F.lit(message) if isinstance(message, str) else message
    return df.select(
        "ledger_id", F.lit(section).alias("section"), F.lit(rule).alias("rule"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (value2 if value2 is not None else F.lit(None)).cast("double").alias("value2"), msg.alias("message"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _fmt(template: str, *cols: Column) -> Column:
    return F.format_string(template, *cols)


class DailyAggregates:
    """Per-ledger aggregates that follow from daily totals alone.

    ``days`` holds ledger_id, day, total and txn_count, one row per ledger and day with transactions.
    """

    def __init__(self, days: DataFrame):
        self.daily = days.select("ledger_id", "day", F.col("total").alias("daily"))
        self.monthly = days.groupBy("ledger_id", month_key("day").alias("month")).agg(F.sum("total").alias("total"))
        self.months = self.monthly.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("months"))
        self.weekdays = days.groupBy("ledger_id", weekday_name("day").alias("weekday"), F.dayofweek("day").alias("_dow")).agg(
            F.sum("total").cast("double").alias("_sum"))
        self.months_of_year = days.groupBy("ledger_id", F.month("day").alias("_m")).agg(
            (F.sum("total").cast("double") / F.sum("txn_count")).alias("_mean"))
        self.totals = days.groupBy("ledger_id").agg(F.sum("total").cast("double").alias("total"), F.sum("txn_count").alias("rows"))


class Aggregates(DailyAggregates):
    """Per-ledger aggregates shared by the finding rules.

    Each is one grouping of the ledger with a map-side partial aggregate, so it shuffles only
    small per-ledger results; what days determine is grouped from daily totals.  Sections built from
    the same ``Aggregates`` reuse the same DataFrames, so Spark plans each grouping once per query and
    reuses its exchange.
    """

    def __init__(self, txn: DataFrame):
        super().__init__(txn.groupBy("ledger_id", day_of("date").alias("day")).agg(
            F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txn_count")))
        self.txn = txn
        a = F.col("amount")
        self.category_months = txn.groupBy("ledger_id", "category", "month").agg(F.sum("amount").alias("total"))
        self.hours = txn.groupBy("ledger_id", F.hour("date").alias("hour")).agg(F.count(F.lit(1)).alias("_c"))
        self.stats = (txn.groupBy("ledger_id").agg(
            F.sum("amount").cast("double").alias("total"), F.count(F.lit(1)).alias("rows"), F.min("date").alias("_first"),
            F.max("date").alias("_last"), F.count_distinct("category").alias("categories"),
            F.avg(F.when(a < 25, 1.0).otherwise(0.0)).alias("small_share"),
            F.avg(F.when(a > 200, 1.0).otherwise(0.0)).alias("large_share"))
            .withColumns({"mean": F.col("total") / F.col("rows"), "span": whole_days(F.col("_first"), F.col("_last"))}))
        cat = txn.groupBy("ledger_id", "category").agg(
            F.sum("amount").alias("_sum"), F.stddev_samp("amount").alias("_std"), F.count(F.lit(1)).alias("_n"),
            F.count_if(a < 20).alias("small_count"), F.sum(F.when(a < 20, a)).alias("_small_sum"))
        w = Window.partitionBy("ledger_id")
        self.categories = cat.withColumns({
            # Null where the sum is zero.
            "share": F.try_divide(F.col("_sum").cast("double") * 100.0, F.sum("_sum").over(w).cast("double")),
            "cv": F.try_divide("_std", F.col("_sum").cast("double") / F.col("_n")),
            "rank": F.row_number().over(w.orderBy(F.col("_sum").desc(), F.col("category").asc())),
        })


# ---------------------------------------------------------------- rules on daily totals
def _daily_patterns(agg: DailyAggregates) -> list[DataFrame]:
    s, shape = "spending_patterns", shape_from_monthly(agg.monthly)
    return [
        _rows(agg.totals, s, "total", value=F.col("total"), value2=F.col("rows"),
              message=_fmt("Total spending %.2f over %d transactions", F.col("total"), F.col("rows"))),
        _rows(shape, s, "trend_up", F.col("shape") == "up", value=F.col("months"), message="Monthly spending is rising"),
        _rows(shape, s, "trend_down", F.col("shape") == "down", value=F.col("months"), message="Monthly spending is falling"),
        _rows(shape, s, "volatile", F.col("shape") == "volatile", value=F.col("months"), message="Monthly spending swings widely"),
    ]


def _daily_timing(agg: DailyAggregates, lean: float = 1.2, min_months: int = 6) -> list[DataFrame]:
    s = "temporal_insights"
    ext = agg.weekdays.groupBy("ledger_id").agg(
        F.min_by("weekday", F.struct((-F.col("_sum")).alias("a"), F.col("weekday").alias("b"))).alias("_hi"),
        F.min_by("weekday", F.struct(F.col("_sum").alias("a"), F.col("weekday").alias("b"))).alias("_lo"),
        F.max("_sum").alias("_hv"), F.min("_sum").alias("_lv"),
        F.avg(F.when(F.col("_dow").isin(1, 7), F.col("_sum"))).alias("_we"),
        F.avg(F.when(~F.col("_dow").isin(1, 7), F.col("_sum"))).alias("_wd"))
    moy = agg.months_of_year.withColumn("_name", month_name_of_number(F.col("_m")))
    mext = moy.groupBy("ledger_id").agg(
        F.min_by("_name", F.struct((-F.col("_mean")).alias("a"), F.col("_name").alias("b"))).alias("_hi"),
        F.min_by("_name", F.struct(F.col("_mean").alias("a"), F.col("_name").alias("b"))).alias("_lo"),
        F.max("_mean").alias("_hv"), F.min("_mean").alias("_lv")).join(agg.months, "ledger_id")
    return [
        _rows(ext, s, "weekday_extremes", subject=F.concat_ws("/", "_hi", "_lo"), value=F.col("_hv"), value2=F.col("_lv"),
              message=_fmt("Most is spent on %s and least on %s", F.col("_hi"), F.col("_lo"))),
        _rows(ext, s, "weekend_heavy", F.col("_we") > lean * F.col("_wd"), value=F.col("_we"), value2=F.col("_wd"),
              message="Weekend days carry more spending than weekdays"),
        _rows(ext, s, "weekday_heavy", F.col("_wd") > lean * F.col("_we"), value=F.col("_we"), value2=F.col("_wd"),
              message="Weekdays carry more spending than weekend days"),
        _rows(mext, s, "month_extremes", F.col("months") >= min_months, F.concat_ws("/", "_hi", "_lo"), F.col("_hv"), F.col("_lv"),
              message=_fmt("Purchases are largest in %s and smallest in %s", F.col("_hi"), F.col("_lo"))),
    ]


def _daily_anomalies(agg: DailyAggregates, dormant_share: float = 0.3) -> list[DataFrame]:
    s = "anomaly_insights"
    spikes = spikes_from_daily(agg.daily).groupBy("ledger_id").agg(F.count(F.lit(1)).alias("_k"))
    days = agg.daily.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("_active"), F.min("day").alias("_f"), F.max("day").alias("_l"))
    cal = F.datediff("_l", "_f") + 1
    dormant = days.select("ledger_id", F.greatest(cal - F.col("_active"), F.lit(0)).alias("_dormant"), cal.alias("_cal"))
    dormant = dormant.withColumn("_share", F.col("_dormant") / F.col("_cal"))
    return [
        _rows(spikes, s, "spike_days", value=F.col("_k"), message=_fmt("%d days with spending spikes", F.col("_k"))),
        _rows(dormant, s, "dormant", F.col("_share") > dormant_share, value=F.col("_dormant"),
              value2=F.col("_share"), message=_fmt("%d days without spending", F.col("_dormant"))),
    ]


def _daily_savings(agg: DailyAggregates) -> list[DataFrame]:
    s = "savings_opportunities"
    peaks = (peaks_from_monthly(agg.monthly).groupBy("ledger_id")
             .agg(F.count(F.lit(1)).alias("_k"), F.sort_array(F.collect_list(F.struct("month_no", "month_name"))).alias("_m"))
             .withColumn("_names", F.array_join(F.transform("_m", lambda x: x["month_name"]), ", ")))
    return [
        _rows(peaks, s, "seasonal_peaks", subject=F.col("_names"), value=F.col("_k"),
              message=_fmt("Spending peaks in %s", F.col("_names"))),
    ]


def _daily_health(agg: DailyAggregates) -> list[DataFrame]:
    s = "financial_health"
    m = agg.monthly.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("_months"),
        F.try_divide(F.stddev_samp(F.col("total").cast("double")), F.avg(F.col("total").cast("double"))).alias("_cv"))
    m = m.where(F.col("_months") >= 2)
    mom = momentum_from_monthly(agg.monthly)
    return [
        _rows(m, s, "months_steady", F.col("_cv") < 0.2, value=F.col("_cv"), message="Monthly spending is steady"),
        _rows(m, s, "months_erratic", F.col("_cv") > 0.5, value=F.col("_cv"), message="Monthly spending is erratic"),
        _rows(mom, s, "recent_increase", F.col("momentum") > 0.2 * F.col("monthly_mean"), value=F.col("momentum"),
              value2=F.col("monthly_mean"), message="Recent months cost more than the first ones"),
        _rows(mom, s, "recent_decrease", F.col("momentum") < -0.2 * F.col("monthly_mean"), value=F.col("momentum"),
              value2=F.col("monthly_mean"), message="Recent months cost less than the first ones"),
    ]


def daily_findings(days: DataFrame) -> DataFrame:
    """Every finding that daily totals (ledger_id, day, total, txn_count) determine, as in :func:`all_findings`."""
    agg = DailyAggregates(days)
    return _union([*_daily_patterns(agg), *_daily_timing(agg), *_daily_anomalies(agg), *_daily_savings(agg), *_daily_health(agg)])


# ---------------------------------------------------------------- sections
def pattern_findings(txn: DataFrame, agg: Aggregates | None = None) -> DataFrame:
    s = "spending_patterns"
    agg = agg or Aggregates(txn)
    st = agg.stats.join(exact_quantiles(txn, BY, "amount", {"median": 0.5}).drop("_n"), BY)
    st = st.withColumn("median", F.col("median").cast("double"))
    return _union([
        *_daily_patterns(agg),
        _rows(st, s, "typical_amount", value=F.col("mean"), value2=F.col("median"),
              message=_fmt("Average transaction %.2f, median %.2f", F.col("mean"), F.col("median"))),
        _rows(st, s, "frequency", F.col("span") > 0, value=F.col("rows") / F.col("span"),
              message=_fmt("About %.2f transactions per day", F.col("rows") / F.col("span"))),
        _rows(st, s, "skewed", F.col("mean") > 1.5 * F.col("median"), value=F.col("mean"), value2=F.col("median"),
              message="A few large purchases pull the average well above the median"),
    ])


def category_findings(txn: DataFrame, top_n: int = 3, agg: Aggregates | None = None) -> DataFrame:
    s = "category_insights"
    agg = agg or Aggregates(txn)
    cat = agg.categories
    top = cat.where(F.col("rank") == 1)
    major = (cat.where(F.col("share") > 10).groupBy("ledger_id")
             .agg(F.count(F.lit(1)).alias("_k"),
                  F.sort_array(F.collect_list(F.struct("rank", "category"))).alias("_names"))
             .where(F.col("_k") >= 2).withColumn("_list", F.array_join(F.transform("_names", lambda x: x["category"]), ", ")))
    top3 = cat.where(F.col("rank") <= top_n)
    slopes = slopes_from_category_months(agg.category_months, top_n).select("ledger_id", "category", "slope")
    sl = top3.join(slopes, ["ledger_id", "category"])
    return _union([
        _rows(top, s, "top_category", subject=F.col("category"), value=F.col("share"),
              message=_fmt("%s is the largest category at %.1f%% of spending", F.col("category"), F.col("share"))),
        _rows(major, s, "major_categories", subject=F.col("_list"), value=F.col("_k"),
              message=_fmt("Spending is spread over %d major categories: %s", F.col("_k"), F.col("_list"))),
        _rows(top3, s, "category_steady", F.col("cv") < 0.5, F.col("category"), F.col("cv"),
              message=_fmt("%s amounts are consistent", F.col("category"))),
        _rows(top3, s, "category_erratic", F.col("cv") > 1.5, F.col("category"), F.col("cv"),
              message=_fmt("%s amounts vary a lot", F.col("category"))),
        _rows(sl, s, "category_rising", F.col("slope") > 0, F.col("category"), F.col("slope"),
              message=_fmt("%s spending is rising", F.col("category"))),
        _rows(sl, s, "category_falling", F.col("slope") < -10, F.col("category"), F.col("slope"),
              message=_fmt("%s spending is falling", F.col("category"))),
    ])


def temporal_findings(txn: DataFrame, lean: float = 1.2, min_months: int = 6, agg: Aggregates | None = None) -> DataFrame:
    s = "temporal_insights"
    agg = agg or Aggregates(txn)
    peak = agg.hours.groupBy("ledger_id").agg(F.min_by("hour", F.struct((-F.col("_c")).alias("a"), F.col("hour").alias("b"))).alias("_hour"))
    return _union([
        *_daily_timing(agg, lean, min_months),
        _rows(peak, s, "business_hours", F.col("_hour").between(9, 17), value=F.col("_hour"),
              message="Most purchases happen during business hours"),
        _rows(peak, s, "evening", F.col("_hour").between(18, 22), value=F.col("_hour"),
              message="Most purchases happen in the evening"),
    ])


def anomaly_findings(txn: DataFrame, dormant_share: float = 0.3, agg: Aggregates | None = None) -> DataFrame:
    s = "anomaly_insights"
    agg = agg or Aggregates(txn)
    out = iqr_outliers(txn)
    large = out.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("_k"), F.first("threshold").alias("_t"))
    cats = out.groupBy("ledger_id", "category").agg(F.count(F.lit(1)).alias("_c"))
    common = (cats.groupBy("ledger_id").agg(
        F.min_by("category", F.struct((-F.col("_c")).alias("a"), F.col("category").alias("b"))).alias("_cat"),
        F.max("_c").alias("_cc"), F.sum("_c").alias("_k")).where(F.col("_k") >= 2))
    return _union([
        _rows(large, s, "large_transactions", value=F.col("_k"), value2=F.col("_t"),
              message=_fmt("%d unusually large transactions above %.2f", F.col("_k"), F.col("_t"))),
        _rows(common, s, "large_category", subject=F.col("_cat"), value=F.col("_cc"),
              message=_fmt("Large transactions are mostly %s", F.col("_cat"))),
        *_daily_anomalies(agg, dormant_share),
    ])


def savings_findings(txn: DataFrame, top_n: int = 3, agg: Aggregates | None = None) -> DataFrame:
    s = "savings_opportunities"
    agg = agg or Aggregates(txn)
    small = (agg.categories.where((F.col("small_count") >= 10) & (F.col("_small_sum") > 200)).join(agg.months, "ledger_id")
             .withColumn("_cost", F.col("_small_sum").cast("double") / F.col("months")))
    rec = recurring_charges(txn).groupBy("ledger_id").agg(F.count(F.lit(1)).alias("_k"))
    top = (agg.categories.where(F.col("rank") <= top_n).join(agg.months, "ledger_id")
           .withColumn("_monthly", F.col("_sum").cast("double") / F.col("months")))
    high = []
    for cat, limit in HIGH_SPENDING.items():
        high.append(_rows(top, s, f"high_{cat.lower()}", (F.col("category") == cat) & (F.col("_monthly") > limit),
                          value=F.col("_monthly"), message=_fmt(f"{cat} averages %.2f a month", F.col("_monthly"))))
    return _union([
        _rows(small, s, "small_purchases", subject=F.col("category"), value=F.col("_cost"), value2=F.col("small_count"),
              message=_fmt("Small %s purchases add up to %.2f a month", F.col("category"), F.col("_cost"))),
        _rows(rec, s, "recurring", value=F.col("_k"), message=_fmt("%d recurring charges to review", F.col("_k"))),
        *high,
        *_daily_savings(agg),
    ])


def health_findings(txn: DataFrame, agg: Aggregates | None = None) -> DataFrame:
    s = "financial_health"
    agg = agg or Aggregates(txn)
    st = agg.stats
    return _union([
        *_daily_health(agg),
        _rows(st, s, "concentrated", F.col("categories") < 4, value=F.col("categories"),
              message="Spending is concentrated in few categories"),
        _rows(st, s, "diverse", F.col("categories") > 10, value=F.col("categories"), message="Spending is spread over many categories"),
        _rows(st, s, "many_small", F.col("small_share") > 0.6, value=F.col("small_share"), message="Most purchases are small"),
        _rows(st, s, "many_large", F.col("large_share") > 0.2, value=F.col("large_share"), message="Many purchases are large"),
    ])


def all_findings(txn: DataFrame) -> DataFrame:
    """All six sections, with ``section_order`` 1..6."""
    agg = Aggregates(txn)
    parts = [pattern_findings(txn, agg=agg), category_findings(txn, agg=agg), temporal_findings(txn, agg=agg),
             anomaly_findings(txn, agg=agg), savings_findings(txn, agg=agg), health_findings(txn, agg=agg)]
    return _union([p.withColumn("section_order", F.lit(i + 1)) for i, p in enumerate(parts)])


def run_pattern_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pattern_findings(ledger(spark, data_dir))


def run_category_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_findings(ledger(spark, data_dir))


def run_temporal_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_findings(ledger(spark, data_dir))


def run_anomaly_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_findings(ledger(spark, data_dir))


def run_savings_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings_findings(ledger(spark, data_dir))


def run_health_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_findings(ledger(spark, data_dir))


def run_all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all findings, write them as a new run of the findings table, and return that run."""
    from ..plans.storage import new_run_folder, source_table_path
    target = new_run_folder(source_table_path(spark, data_dir, "findings"))
    all_findings(ledger(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
