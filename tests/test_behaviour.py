"""Session, order and billing reports against plain loops over the sample log."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomstat.operators.funnels import steps_reached
from loomstat.plans.actions import load_actions
from tests.tables import  write_table


@pytest.fixture(scope="module")
def sessions(spark, sf001):
    by_session = defaultdict(list)
    for r in load_actions(spark, sf001).collect():
        by_session[r.session_id].append(r)
    return [sorted(lines, key=lambda r: (r.action_time, r.record_id)) for lines in by_session.values()]


def rows(df, *key):
    found = {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_long_sessions_are_put_together_from_pieces(spark):
    """Every session is far longer than a partition; steps are drawn at random."""
    draw = random.Random(3)
    events = [(session, place, draw.choice([1, 1, 2, 3, 4, 5])) for session in "abc" for place in range(60)
              for _ in range(draw.choice([1, 2]))] + [("d", 0, 2), ("e", 5, 1), ("e", 5, 2)]
    want = {}
    for session in "abcde":
        at, places = 0, defaultdict(set)
        for s, place, step in events:
            if s == session:
                places[place].add(step)
        for place in sorted(places):
            at += at + 1 in places[place]
        want[session] = at
    df = spark.createDataFrame(events, "session string, place int, step int")
    for partitions in (1, 7, 40):
        reached = steps_reached(df, ["session"], ["place"], "step", 5, partitions)
        assert {r.session: r.reached for r in reached.collect()} == want
    for width in (1, 7, 100):
        cut = df.withColumn("stretch", F.floor(F.col("place") / width))
        reached = steps_reached(cut, ["session"], ["place"], "step", 5, "stretch")
        assert {r.session: r.reached for r in reached.collect()} == want
