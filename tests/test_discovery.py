"""Frequent routes and related pages against brute force on random paths."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from clickpath.operators.related import related_pages
from clickpath.operators.routes import frequent_routes

VIEWS = "userid string, fullurl string, timestamp_format timestamp_ntz, event_id long"


def random_paths(seed: int, users: int, pages: int, crawlers: int) -> dict[str, list[str]]:
    """Made-up visitors with a few pages each, and crawlers that saw every page."""
    draw = random.Random(seed)
    site = [f"p{k}" for k in range(pages)]
    paths = {f"u{k}": draw.sample(site, draw.randint(1, 5)) for k in range(users)}
    return paths | {f"crawler{k}": draw.sample(site, pages) for k in range(crawlers)}


def views_of(spark, paths: dict[str, list[str]]):
    start, draw = dt.datetime(2026, 1, 1), random.Random(1)
    rows = []
    for user, path in paths.items():
        for k, page in enumerate(path):
            # Times tie in pairs, and the first view of some users has none: the event id decides.
            at = None if k == 0 and len(path) % 2 else start + dt.timedelta(minutes=k // 2)
            rows.append((user, page, at, k))
    draw.shuffle(rows)
    return spark.createDataFrame(rows, VIEWS)


def follows(route: tuple[str, ...], path: list[str]) -> bool:
    rest = iter(path)
    return all(page in rest for page in route)


@pytest.mark.parametrize("n", [1, 10, 500])
def test_routes_equal_brute_force(spark, n):
    paths = random_paths(2, 60, 9, 1)
    least = max(2, math.ceil(len(paths) / n))
    short = [p for u, p in paths.items() if not u.startswith("crawler")]
    # Two users follow a route, so at least one of them is not the crawler.
    candidates = {r for p in short for k in range(2, len(p) + 1) for r in combinations(p, k)}
    counts = {r: sum(follows(r, p) for p in paths.values()) for r in candidates}
    expected = {(r, users) for r, users in counts.items() if users >= least}
    found = [(tuple(r.route), r.users) for r in frequent_routes(views_of(spark, paths), n).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_long_route_has_all_its_parts(spark):
    path = [f"p{k}" for k in range(9)]
    found = {tuple(r.route): r.users for r in frequent_routes(views_of(spark, {"a": path, "b": path})).collect()}
    assert len(found) == 2**9 - 9 - 1 and set(found.values()) == {2} and tuple(path) in found


def expected_related(paths: dict[str, list[str]], top: int) -> set[tuple]:
    viewers: dict[str, set[str]] = {}
    for user, path in paths.items():
        for page in path:
            viewers.setdefault(page, set()).add(user)
    rows = set()
    for page, own in viewers.items():
        scored = [(-len(own & v) / len(own | v), other, len(own & v)) for other, v in viewers.items() if other != page]
        ranked = sorted(s for s in scored if s[2] > 1)[:top]
        rows |= {(page, k + 1, other, users, -score) for k, (score, other, users) in enumerate(ranked)}
    return rows


@pytest.mark.parametrize("crawlers", [0, 1, 4])
@pytest.mark.parametrize("masked_users", [0, 3, 12])
def test_related_pages_equal_brute_force(spark, crawlers, masked_users):
    paths = random_paths(3, 80, 40, crawlers)
    # A second kind of crawler saw half of the site, so that pages differ in the crawlers they share.
    paths |= {f"half{k}": [f"p{i}" for i in range(k, 40, 2)] for k in range(crawlers)}
    found = [tuple(r) for r in related_pages(views_of(spark, paths), 5, masked_users).collect()]
    expected = expected_related(paths, 5)
    assert len(found) == len(expected) and set(found) == expected


def test_empty_logs(spark):
    empty = spark.createDataFrame([], VIEWS)
    assert frequent_routes(empty).isEmpty() and related_pages(empty).isEmpty()
