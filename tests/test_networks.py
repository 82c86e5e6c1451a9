"""Chains between cast members, triangles and components of the link graph, against plain searches."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from folders import data_root
from vellum.operators.separation import busiest_member, separation
from vellum.operators.triangles import clustering
from vellum.plans import films


def distances(start, near) -> dict:
    found, layer = {start: 0}, [start]
    while layer:
        layer = sorted({v for u in layer for v in near[u]} - found.keys())
        found |= dict.fromkeys(layer, max(found.values()) + 1)
    return found


def plain_separation(rows: list[tuple]) -> dict:
    items, members = defaultdict(set), defaultdict(set)
    for m, i in rows:
        items[m].add(i)
        members[i].add(m)
    near = {m: {o for i in items[m] for o in members[i]} - {m} for m in items}
    steps = distances(min(items, key=lambda m: (-len(items[m]), m)), near)
    via = {m: min((o for o in near[m] if steps.get(o) == steps[m] - 1), default=None) for m in steps}
    return {m: (steps.get(m), via.get(m)) for m in items}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_cast_separation(spark, where):
    data_dir = os.path.join(data_root(), where)
    cast = spark.read.parquet(f"{data_dir}/film_cast.parquet").select("person_id", "film_id").collect()
    got = films.cast_separation(spark, data_dir).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain_separation([tuple(r) for r in cast])
    assert len(got) == len({r.person_id for r in cast})


def test_separation_of_a_chain(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (9, "z"), (7, None), (2, "d")]
    table = spark.createDataFrame(rows, "person long, film string")
    got = separation(table, busiest_member(table, "person", "film"), "person", "film").collect()
    assert {tuple(r) for r in got} == {(2, 0, None), (1, 1, 2), (3, 1, 2), (4, 2, 3), (9, None, None), (7, None, None)}
    none = table.limit(0)
    assert separation(none, busiest_member(none, "person", "film"), "person", "film").count() == 0


def plain_bow_tie(edges: list[tuple]) -> dict:
    ahead, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
        back[b].add(a)
    nodes = {v for e in edges for v in e}
    component = {}
    for v in sorted(nodes):
        if v not in component:
            both = distances(v, ahead).keys() & distances(v, back).keys()
            component |= {u: v for u in both}
    sizes = Counter(component.values())
    core = min(sizes, key=lambda c: (-sizes[c], c), default=None)
    after, before = distances(core, ahead), distances(core, back)
    zone = lambda v: "core" if component[v] == core else "in" if v in before else "out" if v in after else "other"
    return {v: (component[v], sizes[component[v]], zone(v)) for v in nodes}


def test_triangles_small_case(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 2), (5, 5), (4, 6), (4, 6)]
    got = {r[0]: tuple(r)[1:] for r in clustering(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {1: (2, 1, 1.0), 2: (3, 2, 2 / 3), 3: (3, 2, 2 / 3), 4: (3, 1, 1 / 3), 5: (0, 0, None), 6: (1, 0, None)}
