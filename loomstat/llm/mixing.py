"""Mixing sources to target weights.

Sources form a tree, for example domain, language, source.  A token budget runs down the tree: at
each node it is shared among the children by weight, between the least and the most that each can
give.  What a child cannot supply goes to its siblings first; only when all of them are full does
the node itself fall short, and its own siblings take over.

A leaf whose share exceeds its texts repeats them in epochs, each in its own seeded order, and the
last epoch stops at the token where the share is used up.  Everything runs in built-in functions;
texts are never shuffled, because a leaf's stopping place is found from token sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.storage import stored

SLICE_BITS = 12  # an epoch's order is cut into 4096 slices, of which one is summed row by row


def share_amounts(children: DataFrame) -> DataFrame:
    """Share each parent's ``amount`` among its children: (path, amount).

    ``children`` has parent, path, weight, low, high and amount.  A child gets level * weight, held
    between its low and high; the level is the one at which the children's amounts add up.  As the
    level rises, a child joins in at low / weight and drops out at high / weight.
    """
    turns = children.select("parent", "amount", "low", F.explode(F.array(
        F.struct((F.col("low") / F.col("weight")).alias("at"), F.col("weight").alias("change"),
                 F.col("low").alias("base")),
        F.struct((F.col("high") / F.col("weight")).alias("at"), 
                 (-F.col("weight")).alias("change"), F.lit(0.0).alias("base")))).alias("turn"))
    turns = turns.groupBy("parent", "amount", "turn.at").agg(F.sum("turn.change").alias("change"), F.sum("turn.base").alias("base"))
    in_order = Window.partitionBy("parent").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (turns.withColumn("slope", F.sum("change").over(so_far))
             .withColumn("added", F.coalesce(F.lag("slope").over(in_order) * (F.col("at") - F.lag("at").over(in_order)), F.lit(0.0)))
             .withColumn("total", F.sum("base").over(Window.partitionBy("parent")) + F.sum("added").over(so_far)))
    more = F.when(F.col("slope") > 1e-12, F.greatest(F.lit(0.0), F.col("amount") - F.col("total")) / F.col("slope"))
    levels = turns.where("total <= amount * (1 + 1e-9)").groupBy("parent").agg(
        F.max_by(F.col("at") + F.coalesce(more, F.lit(0.0)), "at").alias("level"))
    return children.join(levels, "parent", "left").select("path", F.greatest("low", F.least(
        "high", F.coalesce("level", F.lit(0.0)) * F.col("weight"))).alias("amount"))


def mix_sources(df: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float = 1.0,
                seed: int = 0, most_epochs: int = 4, least_epochs: int = 0, id_col: str = "doc_id",
                tokens: Column | None = None) -> DataFrame:
    """Repeat, keep or leave out rows so that tokens follow the weights of a tree of sources.

    ``levels`` names the columns of the tree from the top.  ``weights`` maps a node, as the tuple of
    its values from the top, to its weight among its siblings; others weigh 1.  ``budget`` is the
    size of the mix as a multiple of the input's tokens.  Each leaf gives from ``least_epochs`` to
    ``most_epochs`` times its tokens, the last row used whole.  ``tokens`` counts a row's tokens; by
    default one for four bytes of ``text``, which suits scripts with and without spaces.

    Returns all columns and ``epoch``, from 1, in place of a column of that name; a row occurs once
    for each epoch that uses it.  Null and empty values are one node.  A leaf without any tokens is
    kept once.  Rows that repeat an id stand next to each other in every order and are used
    together.  An empty table gives no rows.
    """
    if min(weights.values(), default=1) <= 0 or not 0 <= least_epochs <= most_epochs or most_epochs < 1:
        raise ValueError("weights must be positive and epochs in order")
    tokens = F.octet_length("text") / 4 if tokens is None else tokens
    leaf = F.array(*(F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels))
    sizes = stored(df.select(leaf.alias("leaf"), F.col(id_col).alias("id"),
                             F.coalesce(tokens, F.lit(0)).cast("double").alias("tokens")), "mix-tokens")
    supply = stored(sizes.groupBy("leaf").agg(F.sum("tokens").alias("supply")), "mix-supply")

    known = [F.lit(x) for node, weight in weights.items()
             for x in ("\x1f".join("" if part is None else str(part) for part in node), float(weight))]
    weight = F.coalesce(F.element_at(F.create_map(*known), F.array_join("path", "\x1f")), F.lit(1.0)) if known else F.lit(1.0)
    top = F.greatest(F.lit(float(least_epochs)), F.least(F.lit(float(most_epochs)), F.lit(float(budget))))
    amounts = supply.agg((F.sum("supply") * top).alias("amount")).select(
        F.array().cast("array<string>").alias("path"), "amount")
    for depth in range(1, len(levels) + 1):
        nodes = supply.groupBy(F.slice("leaf", 1, depth).alias("path")).agg(F.sum("supply").alias("supply"))
        nodes = nodes.select("path", F.slice("path", 1, depth - 1).alias("parent"), weight.alias("weight"),
                             (F.col("supply") * least_epochs).alias("low"), (F.col("supply") * most_epochs).alias("high"))
        amounts = share_amounts(nodes.join(amounts.withColumnRenamed("path", "parent"), "parent"))
    empty = F.col("supply") == 0
    whole = F.when(empty, 1).otherwise(F.floor(F.col("amount") / F.col("supply") + 1e-9)).cast("int")
    plan = stored(supply.join(amounts.withColumnRenamed("path", "leaf"), "leaf").select(
        "leaf", whole.alias("epochs"),
        F.when(empty, 0.0).otherwise(F.col("amount") - whole * F.col("supply")).alias("rest")), "mix-plan")

    def order(key: str) -> Column:  # of the epoch after the whole ones
        return F.xxhash64(F.lit(seed), "epochs", key)

    part = F.shiftright("order", 64 - SLICE_BITS)
    last = sizes.join(plan.where("rest > 0.5"), "leaf").withColumn("order", order("id")).withColumn("slice", part)
    running = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut_slices = (last.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("tokens"))
                  .withColumn("upto", F.sum("tokens").over(running))
                  .where("upto >= rest and upto - tokens < rest")
                  .select("leaf", "slice", (F.col("upto") - F.col("tokens")).alias("before")))
    running = Window.partitionBy("leaf").orderBy("order")
    stops = (last.join(cut_slices, ["leaf", "slice"])
             .withColumn("upto", F.col("before") + F.sum("tokens").over(running))
             .where("upto >= rest").groupBy("leaf").agg(F.min("order").alias("stop")))
    plan = stored(plan.join(stops, "leaf", "left"), "mix-stops")

    copies = F.col("epochs") + F.when(order("id") <= F.col("stop"), 1).otherwise(0)
    rows = df.select(F.struct("*").alias("row"), leaf.alias("leaf"), F.col(id_col).alias("id")).join(plan, "leaf")
    rows = rows.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("of_epoch"))
    kept = [F.col("row")[name].alias(name) for name in df.columns if name.lower() != "epoch"]
    return rows.select(*kept, F.col("of_epoch").alias("epoch"))
