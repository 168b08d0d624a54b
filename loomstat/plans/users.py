"""What single users do over the whole visit log: category profiles, products that would suit them, and coming back."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import utc_day
from loomstat.operators.positional import row_index
from loomstat.operators.ranking import top_n_per_group
from loomstat.plans.actions import load_actions
from loomstat.session import run_dir

KINDS = ["click", "order", "pay"]
FACTORS, ROUNDS, SUGGESTIONS = 12, 8, 10


def count_maps(actions: DataFrame) -> DataFrame:
    """Per user, a map from category to count for each kind of action, without zeros.

    Actions are counted per user and category before a user's map is built, so it takes one entry for each category
    however many lines the user has.
    """
    def tagged(ids: Column, kind: str) -> Column:
        return F.transform(F.coalesce(ids, F.array().cast("array<string>")), lambda c: F.struct(
            c.alias("category"), *(F.lit(int(kind == k)).alias(k) for k in KINDS)))

    events = F.concat(tagged(F.array_compact(F.array("click_category_id")), "click"),
                      tagged(F.col("order_category_ids"), "order"), tagged(F.col("pay_category_ids"), "pay"))
    counts = (actions.select("user_id", F.explode_outer(events).alias("e")).groupBy("user_id", "e.category")
              .agg(*(F.coalesce(F.sum(f"e.{kind}"), F.lit(0)).alias(kind) for kind in KINDS)))
    return counts.groupBy("user_id").agg(*(F.map_from_entries(F.collect_list(
        F.when(F.col(kind) > 0, F.struct("category", kind)))).alias(f"{kind}_counts") for kind in KINDS))


def looked_up(counts: str, key: Column) -> Column:
    """The count of a key that may be missing from the map, or null."""
    return F.coalesce(F.try_element_at(counts, key), F.lit(0)).cast("bigint")


def category_profiles(actions: DataFrame) -> DataFrame:
    """Each user's count maps, and how often they order and pay for the category that they click most.

    Ties go to more orders, then more payments, then the smaller category id.
    """
    best = F.array_min(F.transform(F.map_entries("click_counts"), lambda e: F.struct(
        -e["value"], -looked_up("order_counts", e["key"]), -looked_up("pay_counts", e["key"]), e["key"].alias("category"))))
    profiles = count_maps(actions).withColumn("favourite_category", best["category"])
    favourite = F.coalesce("favourite_category", F.lit(""))
    return profiles.withColumns({"favourite_orders": looked_up("order_counts", favourite),
                                 "favourite_pays": looked_up("pay_counts", favourite)})


def user_category_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return category_profiles(load_actions(spark, folder))


def numbered(clicks: DataFrame, key: str) -> DataFrame:
    """The distinct values of a column with a number each, as the factor model needs them."""
    path = run_dir(clicks.sparkSession, f"{key}-numbers")
    numbers = row_index(clicks.select(key).distinct(), [F.col(key)], f"{key}_number")
    numbers.withColumn(f"{key}_number", F.col(f"{key}_number").cast("int")).write.parquet(path)
    return clicks.sparkSession.read.parquet(path)


def product_suggestions(actions: DataFrame, count: int = SUGGESTIONS) -> DataFrame:
    """For each user, the ``count`` best products that others clicked and they did not.

    A factor model of who clicked what scores products for users (alternating least squares on implicit feedback).
    The model is asked for a user's best products, clicked ones included; users who clicked more are asked for more,
    in classes by powers of two, so that enough are left when the clicked ones go.
    """
    spark, path = actions.sparkSession, run_dir(actions.sparkSession, "user-clicks")
    schema = "user_id string, rank int, product_id string, score double"
    (actions.where("click_product_id is not null").groupBy("user_id", F.col("click_product_id").alias("product_id"))
     .agg(F.count("*").alias("clicks")).write.parquet(path))
    clicks = spark.read.parquet(path)
    if clicks.isEmpty():
        return spark.createDataFrame([], schema)
    users, products = numbered(clicks, "user_id"), numbered(clicks, "product_id")
    pairs = run_dir(spark, "user-click-pairs")
    clicks.join(users, "user_id").join(products, "product_id").select("user_id_number", "product_id_number", "clicks").write.parquet(pairs)
    clicked = spark.read.parquet(pairs)
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=1, userCol="user_id_number",
                itemCol="product_id_number", ratingCol="clicks").fit(clicked)

    of_user = clicked.groupBy("user_id_number").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size_class"))
    found = None
    for row in of_user.select("size_class").distinct().collect():  # at most 31
        subset = of_user.where(F.col("size_class") == row.size_class)
        best = model.recommendForUserSubset(subset, count + 2 ** row.size_class)
        found = best if found is None else found.unionByName(best)
    scored = found.select("user_id_number", F.explode("recommendations").alias("r")).select(
        "user_id_number", "r.product_id_number", F.col("r.rating").cast("double").alias("score"))
    new = scored.join(clicked, ["user_id_number", "product_id_number"], "left_anti")
    named = new.join(products, "product_id_number").join(users, "user_id_number").select("user_id", "product_id", "score")
    return top_n_per_group(named, ["user_id"], [F.desc("score"), F.asc("product_id")], count, "rank").select(
        "user_id", "rank", "product_id", "score")


def user_product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return product_suggestions(load_actions(spark, folder))


def retention(actions: DataFrame) -> DataFrame:
    """Of the users who first came on a day, how many came again so many days later.

    A user is reduced to the set of their active days, in one aggregation.
    """
    users = actions.groupBy("user_id").agg(F.collect_set(utc_day(F.col("action_time"))).alias("days"))
    visits = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("active_users"))
    cohort = Window.partitionBy("cohort_day")  # one row for each later day
    sizes = counts.withColumn("cohort_size", F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(cohort))
    return sizes.select("cohort_day", "day_no", "cohort_size", "active_users",
                        (F.col("active_users") / F.col("cohort_size")).alias("share"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention(load_actions(spark, folder))
