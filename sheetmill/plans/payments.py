"""Transaction summaries by region, channel, merchant, campaign and branch."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    sort_array,
    struct,
    translate,
    trim,
    trunc,
    when,
)

from sheetmill.functions.json_text import (
    parse_json_fields,
    string_of,
    extract_distinct_strings,
)
from sheetmill.functions.measures import to_money, safe_divide, sum_money
from sheetmill.functions.weeks import next_run_date
from sheetmill.operators.hierarchy import roll_up
from sheetmill.operators.joins import null_safe_join
from sheetmill.plans.desk import (
    SETTLED_FILTER,
    SETTLED_PAYMENT_FILTER,
    aggregate_weekly_totals,
)
from sheetmill.sources.tables import read_table
from sheetmill.storage import materialize

# Maps each pivoted channel to its output column. The last key is Chinese for "mini program".
CHANNEL_COLUMNS = {
    "app": "app_amount",
    "qr": "qr_amount",
    "pos": "pos_amount",
    "web": "web_amount",
    "小程序": "mini_amount",
}

# KLL sketch size (k) that keeps the rank error within about 0.1%.
_QUANTILE_SKETCH_SIZE = 3000


def subtotal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up settled transactions by region and merchant category, with subtotals and a total.

    Distinct users are counted separately at each level, since a user can appear in several groups.
    The joins directly follow the scans so that AQE can split a large merchant's skewed partition.
    """
    regions = read_table(spark, data_dir, "branches").select("branch_id", "region")
    categories = read_table(spark, data_dir, "merchants").select(
        "merchant_id", "category"
    )
    settled_txns = (
        read_table(spark, data_dir, "txns")
        .filter(SETTLED_FILTER)
        .join(regions, "branch_id", "left")
        .join(categories, "merchant_id", "left")
        .selectExpr("region", "category", "user_id", "amount", "1L AS txn_count")
    )
    # A rollup over empty input emits no grand total, so add a zero-count placeholder row.
    placeholder_df = spark.sql("SELECT 0L AS txn_count")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END"
    )
    return (
        settled_txns.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("region", "category")
        .agg(
            level.alias("level"),
            F.sum("txn_count").alias("txn_count"),
            count_distinct("user_id").alias("user_count"),
            sum_money("amount").alias("amount"),
        )
        .filter("txn_count > 0 OR level = 'total'")
        .select("level", "region", "category", "txn_count", "user_count", "amount")
    )


def channel_crosstab(
    spark: SparkSession, data_dir: str, channels: Mapping[str, str] = CHANNEL_COLUMNS
) -> DataFrame:
    """Pivot each branch's weekly settled amount into one column per channel for export.

    The pivot columns are fixed in advance, so the schema is stable from week to week.
    """
    channel = col("channel")
    amount = col("amount")
    normalized_channel = translate(trim("channel"), ascii_uppercase, ascii_lowercase)
    return (
        read_table(spark, data_dir, "txns")
        .filter(f"{SETTLED_FILTER} AND txn_time IS NOT NULL")
        .groupBy(next_run_date("txn_time").alias("run_date"), "branch_id", "channel")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("channel", coalesce(normalized_channel, lit("")))
        .groupBy("run_date", "branch_id")
        .agg(
            *[
                sum_money(when(channel == name, amount)).alias(output_col)
                for name, output_col in channels.items()
            ],
            sum_money(when(~channel.isin(*channels), amount)).alias("other_amount"),
            sum_money(amount).alias("total_amount"),
        )
    )


def top_merchants_weekly(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top merchants by amount per category and week, including ties, with their share.

    Group totals are aggregated separately, which lets each task apply the top-N limit locally
    before the ranking shuffle.
    """
    group_cols = ["run_date", "category"]
    merchants = read_table(spark, data_dir, "merchants")
    weekly = aggregate_weekly_totals(
        read_table(spark, data_dir, "txns").filter(SETTLED_FILTER), "merchant_id"
    )
    merchant_totals = weekly.join(merchants, "merchant_id")
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc("amount")))
    top_merchants = merchant_totals.withColumn("place", rank).filter(
        col("place") <= places
    )
    category_totals = merchant_totals.groupBy(*group_cols).agg(
        F.sum("amount").alias("overall")
    )
    return (
        null_safe_join(top_merchants, category_totals, group_cols, "inner")
        .withColumn("share", safe_divide(col("amount"), col("overall")))
        .select(
            "run_date",
            "merchant_id",
            "category",
            "merchant_name",
            "place",
            "amount",
            "share",
        )
    )


def campaign_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by JSON campaign and tag, counting each once per distinct tag."""
    json_fields = parse_json_fields(col("extra"), ["campaign", "tags"])
    return (
        read_table(spark, data_dir, "txns")
        .filter("extra IS NOT NULL")
        .select("amount", inline(array(json_fields)))
        .select(
            "amount",
            string_of(col("campaign")).alias("campaign"),
            explode_outer(extract_distinct_strings(col("tags"))).alias("tag"),
        )
        .filter("campaign IS NOT NULL")
        .groupBy("campaign", "tag")
        .agg(count("*").alias("txn_count"), sum_money("amount").alias("amount"))
    )


def merchant_channel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each merchant's lowercased channels as a comma-separated string, most frequent first."""
    ranked_channels = (
        read_table(spark, data_dir, "txns")
        .filter("merchant_id IS NOT NULL AND trim(channel) <> ''")
        .groupBy("merchant_id", lower(trim("channel")).alias("channel"))
        .agg((-count("*")).alias("rarity"))
        .groupBy("merchant_id")
        .agg(sort_array(collect_list(struct("rarity", "channel"))).alias("ranked"))
    )
    return (
        read_table(spark, data_dir, "merchants")
        .join(ranked_channels, "merchant_id", "left")
        .selectExpr(
            "merchant_id",
            "nvl(array_size(ranked), 0) AS channel_count",
            "array_join(ranked.channel, ',') AS channels",
        )
    )


def branch_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's own settled amount and the totals for its entire subtree."""
    branch_totals = (
        read_table(spark, data_dir, "txns")
        .filter(SETTLED_FILTER)
        .groupBy("branch_id")
        .agg(count("*").alias("txns"), F.sum("amount").alias("amount"))
    )
    branches = read_table(spark, data_dir, "branches")
    nodes = branches.selectExpr("branch_id", "parent_id", "1L AS branches")
    nodes = materialize(nodes.join(branch_totals, "branch_id", "left"))
    return roll_up(
        nodes, "branch_id", "parent_id", ["branches", "txns", "amount"]
    ).select(
        "branch_id",
        col("total_branches").alias("branch_count"),
        to_money("amount").alias("own_amount"),
        col("total_txns").alias("txn_count"),
        to_money("total_amount").alias("total_amount"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of settled payment amounts per branch and month.

    The KLL sketches are mergeable and store integer cents, so each estimate is an observed amount.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = kll_sketch_agg_bigint(expr("bigint(amount * 100)"), _QUANTILE_SKETCH_SIZE)
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit(list(quantiles.values()))
    )
    amount_exprs = [
        f"CAST(cents[{i}] * 0.01 AS DECIMAL(18,2)) AS {name}"
        for i, name in enumerate(quantiles)
    ]
    return (
        read_table(spark, data_dir, "txns")
        .filter(SETTLED_PAYMENT_FILTER)
        .filter("branch_id IS NOT NULL AND txn_time IS NOT NULL AND amount IS NOT NULL")
        .groupBy("branch_id", trunc("txn_time", "month").alias("month"))
        .agg(count("*").alias("txn_count"), quantile_cents.alias("cents"))
        .selectExpr("branch_id", "month", "txn_count", *amount_exprs)
    )
