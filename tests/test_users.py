"""User profiles and suggestions against plain loops; users and clicks of the group test are made up."""

from collections import Counter, defaultdict

import numpy as np

from loomstat.plans.actions import load_actions
from loomstat.plans.users import category_profiles, product_suggestions, retention


def test_category_profiles(spark, sf001):
    actions = load_actions(spark, sf001)
    counts = defaultdict(lambda: (Counter(), Counter(), Counter()))
    for r in actions.collect():
        clicks, orders, pays = counts[r.user_id]
        clicks.update([r.click_category_id] if r.click_category_id is not None else [])
        orders.update(r.order_category_ids or [])
        pays.update(r.pay_category_ids or [])
    got = category_profiles(actions).collect()
    assert len(got) == len(counts)
    for r in got:
        clicks, orders, pays = counts[r.user_id]
        best = min(clicks, key=lambda c: (-clicks[c], -orders[c], -pays[c], c), default=None)
        assert (r.click_counts, r.order_counts, r.pay_counts) == (clicks, orders, pays)
        assert (r.favourite_category, r.favourite_orders, r.favourite_pays) == (best, orders[best], pays[best])


def test_suggestions_stay_in_the_users_group(spark):
    rng = np.random.default_rng(8)
    rows = [(f"u{user}", f"p{user % 3}-{product}") for user in range(165) for product in rng.choice(40, 20, replace=False)]
    clicked = set(rows)
    found = product_suggestions(spark.createDataFrame(rows + rows[:50], "user_id string, click_product_id string")).collect()
    assert len(found) == 165 * 10 == len({(r.user_id, r.product_id) for r in found} - clicked)
    assert np.mean([r.product_id.startswith(f"p{int(r.user_id[1:]) % 3}-") for r in found]) > 0.9
    by_user = defaultdict(list)
    for r in found:
        by_user[r.user_id].append((-r.score, r.product_id, r.rank))
    assert all([rank for *_, rank in sorted(rows)] == list(range(1, 11)) for rows in by_user.values())


def test_few_products_are_suggested_whole(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("d", None)]
    found = product_suggestions(spark.createDataFrame(rows, "user_id string, click_product_id string")).collect()
    assert {(r.user_id, r.product_id) for r in found} == {("a", "z"), ("b", "x"), ("b", "z"), ("c", "x"), ("c", "y")}


def test_retention(spark, sf001):
    actions, days = load_actions(spark, sf001), defaultdict(set)
    for r in actions.selectExpr("user_id", "unix_seconds(action_time) DIV 86400 AS day").collect():
        days[r.user_id].add(r.day)
    sizes = Counter(min(of_user) for of_user in days.values())
    counts = Counter((min(of_user), day - min(of_user)) for of_user in days.values() for day in of_user)
    rows = retention(actions).selectExpr("unix_date(cohort_day) AS first", "*").collect()
    assert {(r.first, r.day_no): (r.cohort_size, r.active_users, r.share) for r in rows} == {
        key: (sizes[key[0]], n, n / sizes[key[0]]) for key, n in counts.items()}
    assert len(rows) == len(counts)
