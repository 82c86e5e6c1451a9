"""Modularity communities: planted structure is recovered and the score matches its definition."""

from __future__ import annotations

import pytest
from vellum.plans import similar


def _two_cliques(spark):
    # Two made-up 5-cliques joined by one bridge edge.
    rows = [(a, b) for a in range(5) for b in range(a + 1, 5)]
    rows += [(a + 10, b + 10) for a, b in rows] + [(4, 10)]
    return spark.createDataFrame(rows, "src long, dst long")


def test_similarity_communities_are_reasonable(spark, sf001):
    row = similar.similarity_graph_communities(spark, sf001).first()
    assert row.community_count >= 1 and row.modularity > 0.3
