"""How far groups of ordered events get through a list of steps.

A window or a list per group would put a crawler's whole session into one task.  Here groups are cut into
successive pieces, by range partitions or by a column such as the hour, so such a group spreads over many
tasks.  Each of its pieces is reduced to a few numbers: the step a group is at after the piece, for each step
it may be at before.  Put together in order, they give the group's last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps_reached(events: DataFrame, group: Sequence[str], order: Sequence[str], step: str, steps: int,
                  pieces: int | str) -> DataFrame:
    """The last step that each group reaches, as ``reached`` (0: not even the first).

    An event is of step 1 to ``steps`` and counts if its group has just reached the step before; other events may lie
    between.  Of events that are equal in ``order``, one counts at most.

    ``pieces`` is a number of range partitions, or a column that never falls along ``order``, is the same for equal
    places, and cuts a group into stretches that each fit one list.  A column saves the shuffle into ranges and the
    pass over the events that finds their bounds.
    """
    def after(visits: Column | str, before: Column) -> Column:
        return F.aggregate(visits, before, lambda at, v: F.when(v["back"] == -at - 1, at + 1).otherwise(at))

    if isinstance(pieces, int):
        cut = events.repartitionByRange(pieces, *group, *order).withColumn("piece", F.spark_partition_id())
    else:
        cut = events.withColumnRenamed(pieces, "piece")
    # Later steps of one place come first, so that none follows from another.
    visits = F.array_sort(F.collect_list(F.struct(*order, (-F.col(step)).cast("int").alias("back"))))
    states = cut.groupBy(*group, "piece").agg(visits.alias("visits")).select(
        *group, F.struct("piece", F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda s: after("visits", s)).alias("after")).alias("state"))
    return states.groupBy(*group).agg(F.array_sort(F.collect_list("state")).alias("states")).select(
        *group, F.aggregate("states", F.lit(0), lambda at, state: F.get(state["after"], at)).alias("reached"))
