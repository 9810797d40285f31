"""Same homes, amenity premiums, the price index, request drift and name suggestions on small made-up tables."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from parcelkit.plans.comparables import value_requests
from parcelkit.plans.drift import FEATURES, drift
from parcelkit.plans.name_suggestions import suggest_names
from parcelkit.plans.premiums import premiums
from parcelkit.plans.price_index import price_index
from parcelkit.plans.repair import NUMERIC
from parcelkit.plans.same_homes import homes

HOME = "property_id string, property_type string, society string, sector string, bedRoom int, bathroom int, " \
    "balcony string, floorNum int, facing string, area double, price double"


def test_homes_equal_pairwise_linking(spark):
    draw = random.Random(3)
    rows = []
    for i in range(300):
        society = draw.choice(["a", "a", "a", "b", None, "independent"])
        area = draw.choice([None, *[1000.0 + 4 * draw.randrange(60) for _ in range(6)], 0.0])
        rows.append((f"p{i:03}", "flat", society, draw.choice(["s", None]), 2, 2, "1", None, "NA", area, draw.choice([None, 1.0, 2.5, 3.0])))
    home = {r[0]: r[0] for r in rows}

    def root(x):
        while home[x] != x:
            x = home[x]
        return x

    for a in rows:
        for b in rows:
            usable = None not in (a[2], a[9], b[9]) and a[2] != "independent"
            if usable and a[1:9] == b[1:9] and 100 * abs(a[9] - b[9]) <= max(a[9], b[9]):
                low, high = sorted((root(a[0]), root(b[0])))
                home[high] = low
    members = defaultdict(list)
    for r in rows:
        members[root(r[0])].append(r)
    want = {}
    for name, of in members.items():
        prices = [r[10] for r in of if r[10] is not None]
        for r in of:
            want[r[0]] = (name, len(of), min(prices, default=None), max(prices, default=None))
    got = homes(spark.createDataFrame(rows, HOME)).collect()
    assert len(got) == len(rows)
    assert {r.property_id: (r.home_id, r.n_listings, r.lowest_price, r.highest_price) for r in got} == want
    assert homes(spark.createDataFrame([], HOME)).count() == 0


def test_premiums_compare_within_groups(spark):
    draw = random.Random(5)
    rows = [
        ("flat", draw.choice(["x", "y", "z", None]), draw.choice([0.0, None, 4000.0, 5000.0, 9000.0]),
         draw.choice([None, [], ["Pool"], ["Pool", "Gym"], ["Gym", "Gym", None]]))
        for _ in range(200)
    ] + [("house", "x", 7000.0, ["Only here"])]
    got = {r.amenity: r for r in premiums(spark.createDataFrame(rows, "property_type string, sector string, price_per_sqft double, amenities array<string>")).collect()}
    used = [r for r in rows if r[1] and r[2] and r[3] is not None]
    assert set(got) == {"Pool", "Gym", "Only here"}
    for amenity in ("Pool", "Gym"):
        above = below = 0.0
        for group in {r[:2] for r in used}:
            having = [math.log(r[2]) for r in used if r[:2] == group and amenity in r[3]]
            lacking = [math.log(r[2]) for r in used if r[:2] == group and amenity not in r[3]]
            if having and lacking:
                w = len(having) * len(lacking) / (len(having) + len(lacking))
                above, below = above + w * (np.mean(having) - np.mean(lacking)), below + w
        assert got[amenity].premium == pytest.approx(math.exp(above / below) - 1)
        assert got[amenity].n_listings == sum(amenity in r[3] for r in used)
    assert got["Only here"].premium is None


def test_price_index_equals_a_plain_regression(spark):
    draw = np.random.default_rng(1)
    months = [datetime.date(2023, m, 1) for m in range(1, 7)]
    rows = []
    for i in range(400):
        sector, month = int(draw.integers(5)), int(draw.integers(5))
        area, rooms, baths = float(draw.normal(7, 0.3)), float(draw.integers(1, 5)), float(draw.integers(1, 4))
        price = area + 0.1 * rooms + 0.2 * sector + 0.03 * month + float(draw.normal(0, 0.1))
        rows.append((f"s{sector}", ["flat", "house"][i % 2], ["new", "old"][i % 3 == 0], months[month], area, rooms, baths, price))
    rows += [("apart", "flat", "new", months[5], 7.0, 2.0, 2.0, 9.0), ("apart", "flat", "old", months[5], 7.1, 2.0, 1.0, 9.0)]
    schema = "sector string, property_type string, age string, month date, log_area double, bedRoom double, bathroom double, log_price double"
    got = {r.month: r for r in price_index(spark.createDataFrame(rows, schema)).collect()}
    levels = [(c, v) for c in range(4) for v in sorted({r[c] for r in rows})]
    design = np.array([[1.0, r[4], r[5], r[6], *[float(r[c] == v) for c, v in levels]] for r in rows])
    effects = np.linalg.lstsq(design, np.array([r[7] for r in rows]), rcond=None)[0][4:]
    of = {v: e for (c, v), e in zip(levels, effects) if c == 3}
    for month in months[:5]:
        assert got[month].price_index == pytest.approx(100 * math.exp(of[month] - of[months[0]]), rel=1e-6)
        assert got[month].n == sum(r[3] == month for r in rows)
    assert got[months[5]].price_index is None  # this month shares no sector with the others
    assert price_index(spark.createDataFrame([], schema)).count() == 0


def test_drift_of_known_distributions(spark):
    schema = ", ".join(f"{c} {'double' if c in NUMERIC else 'string'}" for c in FEATURES)

    def table(numbers, labels):
        return spark.createDataFrame([tuple(n if c in NUMERIC else v for c in FEATURES) for n, v in zip(numbers, labels)], schema)

    model, requests = table([1.0, 2.0, 3.0, None], ["a", "a", "b", "b"]), table([2.0, 3.0, 4.0, 5.0, None], ["a", "c", None, "c", "b"])
    got = {r.feature: tuple(r)[1:] for r in drift(model, requests).collect()}
    assert set(got) == set(FEATURES)
    assert got["bedRoom"] == pytest.approx((0.25, 0.2, 0.5, 0.5))
    assert got["sector"] == pytest.approx((0.0, 0.2, 0.5, 0.5))
    empty = {r.feature: tuple(r)[1:] for r in drift(model, table([], [])).collect()}
    assert empty["sector"] == (0.0, None, None, None) and len(empty) == len(FEATURES)


def test_suggestions_equal_brute_force(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
        return row[-1]

    names = ["Jasana Towers", "Jasana Tower", "Élan Héights", "Avora Heights", "avora heights", "Dalita", "", "PropertyName", "Zed"]
    asked = {1: " jasana   TOWRS ", 2: "élan heights", 3: "Dalita", 4: None, 5: "", 6: "Jasana towrs", 7: "☃☃☃"}
    projects = spark.createDataFrame([(n,) for n in names * 2], "PropertyName string")
    got = defaultdict(list)
    for r in suggest_names(spark.createDataFrame(list(asked.items()), "lookup_id long, project_name string"), projects).orderBy("rank").collect():
        got[r.lookup_id].append((r.distance, r.project))
    known = [n for n in names if n != "PropertyName"]
    want = {i: sorted((edits(" ".join(asked[i].lower().split()), n.lower()), n) for n in known)[:5] for i in (1, 2, 6, 7)}
    assert got == want


def test_comparables_far_from_most_ads(spark):
    """Requests at the edges, before most ads and in a dense range still get their exact nearest ads."""
    draw = random.Random(9)
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    ads = []
    for i in range(2000):
        area = float(draw.choice([1000 + draw.randrange(50), draw.randrange(100, 90000)]))
        for _ in range(draw.choice([1, 1, 2])):
            when = start + datetime.timedelta(hours=draw.randrange(5000))
            ads.append((f"a{i}", "flat", "s", 2, draw.choice([None, 1.0, 2.0]), 5000.0 + i, area, when))
    requests = [
        (i, "flat", "s", 2.0, draw.choice([None, 1.0, 1010.0, 40000.0, 1e7, math.nan]), start + datetime.timedelta(hours=h))
        for i, h in enumerate([0, 5, 20, 100, 1000, 2500, 4000, 5000] * 8)
    ]
    got = defaultdict(list)
    schema = "property_id string, property_type string, sector string, bedRoom int, price double, price_per_sqft double, area double, scraped_at timestamp"
    asked = spark.createDataFrame(requests, "request_id long, property_type string, sector string, bedRoom double, built_up_area double, requested_at timestamp")
    for r in value_requests(asked, spark.createDataFrame(ads, schema)).orderBy("request_id", "rank").collect():
        got[r.request_id].append((r.property_id, r.price, r.area))
    want = {}
    for i, *_, area, when in requests:
        latest = {}
        for ad in sorted(ads, key=lambda a: (a[7], a[4] or 0)):
            if ad[7] <= when:
                latest[ad[0]] = ad
        near = sorted((a for a in latest.values() if a[4]), key=lambda a: (abs(a[6] - (area or 0)), -a[7].timestamp(), a[0]))[:10]
        if area is not None and not math.isnan(area) and near:
            want[i] = [(a[0], a[4], a[6]) for a in near]
    assert got == want
