"""Nearest vectors for many query vectors at once, approximately: an index of cells with several probes.

A bounded number of the data vectors, chosen by hash, serve as pivots. A data vector
belongs to the cell of its nearest pivot, and a query looks into the cells of its
``probes`` nearest pivots. Both sides of a cell are cut into packs of bounded size,
and packs meet in a join, so neither a popular cell nor a popular query vector ends
in one task. Distances are computed from the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 16_384
PROBES = 24
PACK = 1024


def _pivots(data: DataFrame, most: int) -> dict[int, np.ndarray]:
    """For each length of vectors, about the square root of their number, at most ``most``."""
    sizes = data.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.sqrt(F.count("vector"))).alias("wanted"))
    order = Window.partitionBy("length").orderBy(F.xxhash64("vector"), "id")
    ranked = data.select("id", "vector", F.size("vector").alias("length")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    rows = ranked.join(sizes, "length").filter(F.col("place") <= F.col("wanted")).select("length", "vector").collect()
    return {n: np.array([r.vector for r in rows if r.length == n]) for n in {r.length for r in rows}}


def _with_cells(df: DataFrame, pivots: dict[int, np.ndarray], probes: int) -> DataFrame:
    """Each row once for each of the ``probes`` cells nearest to it; rows of a length without pivots vanish."""
    @F.arrow_udf("array<string>")
    def nearest(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors.to_pylist():
            near = pivots.get(len(vector))
            if near is None:
                out.append([])
                continue
            distances = ((near - np.array(vector)) ** 2).sum(axis=1)
            out.append([f"{len(vector)}:{i}" for i in np.argsort(distances, kind="stable")[:probes]])
        return pa.array(out, pa.list_(pa.string()))

    return df.select("id", "vector", F.explode(nearest("vector")).alias("cell"))


def _packs(df: DataFrame, name: str, size: int = PACK) -> DataFrame:
    """Rows of a cell in packs of about ``size``."""
    many = df.groupBy("cell").agg(F.ceil(F.count("id") / size).alias("packs"))
    dealt = df.join(many, "cell").withColumn("pack", F.pmod(F.xxhash64("id"), F.col("packs")))
    return dealt.groupBy("cell", "pack").agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("pack")


def nearest_vectors(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = PIVOTS, probes: int = PROBES) -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest rows of ``data``: id, rank, neighbor and Euclidean distance.

    Both have a unique whole number ``id`` and a ``vector`` without nulls; vectors of
    unequal length never meet. Equal distances rank by neighbor.
    """
    found = _pivots(data, pivots)
    pairs = _packs(_with_cells(queries, found, probes), "asking").join(_packs(_with_cells(data, found, 1), "held"), "cell").select("asking", "held")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, held in zip(batch.column("asking"), batch.column("held")):
                ids, vectors = _unpacked(held)
                order = np.argsort(ids)
                ids, vectors = ids[order], vectors[order]
                users, points = _unpacked(asking)
                for start in range(0, len(users), 128):
                    some = points[start:start + 128]
                    distances = np.sqrt(((some[:, None, :] - vectors[None, :, :]) ** 2).sum(axis=2))
                    near = np.argsort(distances, axis=1, kind="stable")[:, :k]
                    yield pa.record_batch([pa.array(np.repeat(users[start:start + 128], near.shape[1])), pa.array(ids[near].ravel()),
                                           pa.array(np.take_along_axis(distances, near, 1).ravel())], ["id", "neighbor", "distance"])

    order = Window.partitionBy("id").orderBy("distance", "neighbor")
    return pairs.mapInArrow(best, "id bigint, neighbor bigint, distance double").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k).select("id", "rank", "neighbor", "distance")


def _unpacked(pack: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    rows = pack.values
    ids, vectors = rows.field("id").to_numpy(), rows.field("vector")
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
