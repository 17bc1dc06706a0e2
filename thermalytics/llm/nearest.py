"""Exact nearest vectors by inner product, found through score histograms.

Candidates stay where they are stored, and the queries come to them in blocks of
bounded size.  The first pass counts all scores of a block in wide bins; the bin
that holds a query's kth best score is then divided again until it is one score
wide.  A last pass keeps what reaches that score, and of equal scores the smaller
ids.  Only counts and the rows that reach the kth score are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalytics.llm.staging import stage
from thermalytics.session import run_folder

BINS = 4096
#: Vectors of queries that are sent to the tasks at once; hashing deals them, so blocks differ by little.
BLOCK_BYTES = 2**24
#: Rows that are multiplied at once.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096
#: Sums below this are exact in 64-bit floating point.
EXACT = 2**53


def scaled(vector: Column, scale: int = 256) -> Column:
    """The vector in whole numbers, floor(scale * x); null if it is null or holds null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _scores(queries: pd.DataFrame, candidates: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All inner products, and which of them take part: all but a query with its own row."""
    left, right = np.stack(queries["vector"]), np.stack(candidates["vector"])
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < EXACT:
        scores = (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    else:
        scores = left @ right.T
    return scores, queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()[None, :]


def _counted(k: int):
    def count(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """Per query its highest occupied bins here, down to the one with its kth score."""
        scores, part = _scores(queries, candidates)
        low, width, span = (queries[c].to_numpy()[:, None] for c in ("low", "width", "span"))
        above = (scores - low).view(np.uint64)  # right even where the difference is too large for a signed number
        part &= (scores >= low) & ((span == 0) | (above < span.astype(np.uint64)))
        bins = np.minimum(above // width.astype(np.uint64), BINS - 1).astype(np.int64)
        rows = np.broadcast_to(np.arange(len(queries))[:, None], bins.shape)
        held = np.bincount((rows * BINS + bins)[part], minlength=len(queries) * BINS).reshape(-1, BINS)
        higher = np.cumsum(held[:, ::-1], axis=1)[:, ::-1] - held
        row, at = np.nonzero((held > 0) & (higher < k))
        return pd.DataFrame({"id": queries["id"].to_numpy()[row], "bin": at, "n": held[row, at]})
    return count


def _reaching(k: int):
    def keep(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        """What reaches the query's kth score, at most k of it from here."""
        scores, part = _scores(queries, candidates)
        row, column = np.nonzero(part & (scores >= queries["low"].to_numpy()[:, None]))
        found = pd.DataFrame({"query_id": queries["id"].to_numpy()[row], "vec_id": candidates["id"].to_numpy()[column],
                              "score": scores[row, column]})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)
    return keep


def _meeting(queries: Broadcast, visit: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What ``visit`` finds for the queries among a task's candidates of the same length."""
        asked = dict(tuple(queries.value.groupby("dims")))
        for rows in batches:
            for dims, candidates in rows.groupby("dims"):
                for at in range(0, len(candidates), CANDIDATE_ROWS):
                    for start in range(0, len(asked.get(dims, ())), QUERY_ROWS):
                        yield visit(asked[dims].iloc[start:start + QUERY_ROWS], candidates.iloc[at:at + CANDIDATE_ROWS])
    return run


def _best(candidates: DataFrame, queries: pd.DataFrame, reach: int, k: int) -> DataFrame:
    """The ``k`` best of ``candidates`` for one block of queries; no score is larger than ``reach``."""
    context, half = candidates.sparkSession.sparkContext, BINS // 2
    width = reach // half + 1
    queries = queries.sort_values("id", ignore_index=True)
    # A span of 0 stands for all scores.
    queries = queries.assign(low=-half * width, width=width, span=0, above=0)
    while True:
        counts = candidates.mapInPandas(_meeting(context.broadcast(queries), _counted(k)), "id long, bin long, n long")
        # From the top down, the bins that bring a query to k scores: at most k of them.
        top = (counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
               .withColumn("to_here", F.expr("sum(n) over (partition by id order by bin desc)"))
               .where(F.col("to_here") - F.col("n") < k).toArrow().to_pandas())
        top["row"] = queries["id"].searchsorted(top["id"])
        top = top[queries["above"].to_numpy()[top["row"]] + top["to_here"] >= k]
        top = top.sort_values("bin").drop_duplicates("row", keep="last")
        # Queries with too few candidates keep the lowest bound, which everything reaches.
        low, above = queries["low"].to_numpy().copy(), queries["above"].to_numpy().copy()
        low[top["row"]] += half * width + (top["bin"].to_numpy() - half) * width
        above[top["row"]] += (top["to_here"] - top["n"]).to_numpy()
        narrower = max(1, -(-width // BINS))
        queries = queries.assign(low=low, above=above, span=width, width=narrower)
        if width == 1:
            break
        width = narrower
    best = candidates.mapInPandas(_meeting(context.broadcast(queries), _reaching(k)),
                                  "query_id long, vec_id long, score long")
    return best.withColumn("rank", F.expr(
        "row_number() over (partition by query_id order by score desc, vec_id)")).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other rows of each query: query_id, rank, vec_id, score.

    ``is_query`` selects the queries among the rows.  Vectors that are null or
    hold null or non-finite components take no part, nor do rows without a key;
    vectors of different length are not compared.  Of rows that repeat a key, one
    takes part.  Queries with fewer than ``k`` candidates get all of them.
    """
    whole = (vectors.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector)).alias("vector"),
                            is_query.alias("asks")).where("id is not null and vector is not null and size(vector) > 0")
             .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    whole = stage(whole.withColumn("dims", F.size("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = whole.agg(F.sum(F.when(F.col("asks"), F.col("dims"))).alias("asked"), F.max(square).alias("longest")).first()
    reach = min(math.ceil(size.longest or 0) + 1, 2**63 - BINS)  # no inner product is larger than the longest square
    blocks = max(1, -(-(size.asked or 0) * 8 // BLOCK_BYTES))

    candidates = whole.select("id", "vector", "dims")
    queries = stage(candidates.where(whole["asks"]).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
                    .repartition("block").sortWithinPartitions("block"), "queries")
    found = run_folder(vectors.sparkSession, "corpus/nearest")
    for block in range(blocks):
        asked = queries.where(F.col("block") == block).drop("block").toArrow().to_pandas()
        best = _best(candidates, asked, reach, k)
        best.write.mode("append").parquet(found)
    return vectors.sparkSession.read.schema(best.schema).parquet(found)
