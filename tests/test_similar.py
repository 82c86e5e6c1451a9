"""Saved similar-film pages, the graph built from them and its metrics."""

from __future__ import annotations

import os

import pytest
from folders import data_root
from oracle import assert_same_rows, duck
from test_graphs import _bfs_all_pairs

from vellum.plans import similar


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_flatten_against_sql(spark, where):
    data_dir = os.path.join(data_root(), where)
    assert_same_rows(similar.similar_pages_flatten(spark, data_dir), duck(data_dir), similar.SIMILAR_PAGES_FLATTEN_SQL)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_crawl_against_sql(spark, where):
    data_dir = os.path.join(data_root(), where)
    assert_same_rows(similar.similar_film_graph_crawl(spark, data_dir), duck(data_dir), similar.SIMILAR_FILM_GRAPH_CRAWL_SQL)


def test_metrics_brute_force(spark, sf001):
    edges = [(r.source, r.target) for r in similar.similar_film_graph_crawl(spark, sf001).collect()]
    vertices = {v for e in edges for v in e}
    pairs, total, top = _bfs_all_pairs(edges)
    row = similar.similarity_graph_metrics(spark, sf001).first()
    assert (row.vertex_count, row.edge_count, row.diameter) == (len(vertices), len(edges), top)
    assert row.avg_degree == pytest.approx(len(edges) / len(vertices))
    assert row.avg_path_length == pytest.approx(total / pairs)
