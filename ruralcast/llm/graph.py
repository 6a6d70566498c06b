"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruralcast.session import write_step


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the columns ``u`` and ``v`` (BIGINT), in either order. Returns
    ``(id, component)`` for every linked id except the smallest of its component;
    ids that are missing from the result are their own component. Links with a
    NULL end are ignored.

    Each pass points every id at the smallest neighbour it knows and hands that
    neighbour on to the others, so the number of passes grows with the logarithm
    of the longest chain. Minima are combined before each shuffle, and no group
    of neighbours is ever gathered in one place.
    """
    stars = write_step(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .where("u > v").distinct(), "stars")
    before = None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.countDistinct("u").alias("ids"),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("code")).first()
        if state == before or state["n"] == 0:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = write_step(smaller.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "stars")


def block_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it can reach."""
    n = len(linked)
    root = np.arange(n)
    while True:
        seen = np.where(linked, root[None, :], n).min(axis=1, initial=n)
        new = np.minimum(root, seen)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
