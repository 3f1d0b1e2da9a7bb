"""The dashboard cube, campaign results and price suggestions against brute force; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

from storeledger.plans.dashboards import campaign_results, price_suggestions

CATALOG = "product_id string, option string, unit_price double, margin_rate double"
RULES = "rule_file string, seq bigint, entry_id bigint, product_id string, start_date date, end_date date, value bigint"


def _starts(day):
    return {"day": day, "week": day - timedelta(day.weekday()), "month": day.replace(day=1)}


def test_campaigns_equal_a_walk_over_the_calendar(spark):
    rng = random.Random(8)
    first, length = date(2025, 7, 1), 60
    sales = [(p, first + timedelta(d), float(rng.randint(1, 9)), 1.0, rng.randint(-50, 50) / 4, rng.randint(0, 3), 0.5) for p in "abc" for d in range(length) for _ in range(rng.choice([0, 0, 1, 2]))]
    sales += [("a", first, 1.0, 0.0, 1.0, 0, 0.0), ("d", first + timedelta(length - 1), 1.0, 0.0, 1.0, 0, 0.0)]
    rules = []
    for seq in range(40):
        start = first + timedelta(rng.randint(-5, length))
        rules.append(("rewards" if seq % 4 else "purchases", seq, seq, rng.choice("abcx"), start, start + timedelta(rng.randint(0, 6)), rng.choice([0, 10, 20])))
    report = spark.createDataFrame(sales, "product_id string, report_date date, quantity double, refund_quantity double, net_profit double, reward bigint, seed_cost double")
    found = campaign_results(report, spark.createDataFrame(rules, RULES))

    expected = []
    for product in "abcd":
        free, campaign = [], []
        for day in [first + timedelta(d) for d in range(length + 1)]:
            held = [r for r in rules if r[0] == "rewards" and r[3] == product and r[4] <= day <= r[5]]
            if day < first + timedelta(length) and held and min(held)[-1] > 0:
                campaign.append(day)
                continue
            if campaign:
                def total(days, value):
                    return sum(value(s) for s in sales if s[0] == product and s[1] in days)

                last = free[-7:] if len(free) >= 7 else None
                sums = [total(campaign, lambda s: s[5]), total(campaign, lambda s: s[6])]
                rates = [total(d, v) / len(d) if d else None for d in (campaign, last) for v in (lambda s: s[2] - s[3], lambda s: s[4])]
                expected.append((product, campaign[0], campaign[-1], len(campaign), *sums, *rates))
                campaign = []
            free.append(day)
    assert len(expected) > 8
    assert sorted(map(tuple, found.collect())) == expected


def test_campaigns_of_an_empty_report(spark):
    report = spark.createDataFrame([], "product_id string, report_date date, quantity double, refund_quantity double, net_profit double, reward bigint, seed_cost double")
    rules = spark.createDataFrame([("rewards", 0, 0, "a", date(2025, 7, 1), date(2025, 7, 2), 5)], RULES)
    assert campaign_results(report, rules).collect() == []


def test_nearest_known_option_is_suggested(spark):
    catalog = [
        ("1", "블랙", 100.0, 0.5), ("1", "블루", 200.0, 0.5), ("1", "", 300.0, 0.1), ("1", "화이트", None, 0.5),
        ("2", "b", 10.0, 0.5), ("2", "a", 20.0, 0.5), ("3", "x", 10.0, None),
    ]
    sold = [("1", "옵션: 블랙"), ("1", "옵션: 블랙"), ("1", "화이트"), ("1", ""), ("2", "c"), ("3", "y"), ("4", "z")]
    report = [(p, o, 3.0, 1.0, False) for p, o in sold] + [("1", "블루", 9.0, 0.0, True)]
    got = price_suggestions(spark.createDataFrame(report, "product_id string, option string, quantity double, refund_quantity double, priced boolean"), spark.createDataFrame(catalog, CATALOG))
    none = (None,) * 4
    assert sorted(map(tuple, got.collect())) == [
        ("1", "", 2.0, *none), ("1", "옵션: 블랙", 4.0, "블랙", 4, 400.0, 200.0), ("1", "화이트", 2.0, *none),
        ("2", "c", 2.0, "a", 1, 40.0, 20.0), ("3", "y", 2.0, *none), ("4", "z", 2.0, *none),
    ]
