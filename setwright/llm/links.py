"""Cluster rows from their similarity links without materializing the pairs.

Exact duplicates are first collapsed into one representative. A task that finds links between representatives emits just
one row per representative: its link count and the smallest id reachable within that task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.operators.graphs import connected_components
from setwright.skew import skew_join
from setwright.storage.scratch import materialize

LINK_SUMMARY_SCHEMA = "id bigint, n_links bigint, root bigint"


def summarize_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarize distinct links, given as row indices into a tile that is sorted by ``id`` and has ``n_copies``."""
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, n_copies[dst], len(ids)).astype(np.int64)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_links = n_links > 0
    return pa.table(
        {
            "id": ids[has_links],
            "n_links": n_links[has_links],
            "root": ids[roots[has_links]],
        }
    )


def assign_clusters(
    members: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id`` (the smallest id in its connected component).

    ``members`` has ``id`` and a ``digest`` shared by exact duplicates. A row with a null digest has no links.
    ``representatives`` has one row per digest, with its smallest ``id`` and its ``n_copies``.
    """
    summaries = materialize(summaries)
    roots = connected_components(summaries.selectExpr("id AS node", "root AS other"))
    digest_clusters = (
        representatives.select("digest", "id", "n_copies")
        .join(
            summaries.groupBy("id").agg(expr("sum(n_links) AS n_links")), "id", "left"
        )
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "digest",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS class_id",
        )
        .filter("n_links > 0")
    )
    return skew_join(
        members.select("id", "digest"), digest_clusters, ["digest"], "left"
    ).selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )
