"""Recommend products to reviewers by matrix factorisation.

Reviewers and products get factors by alternating least squares over what was
read, with more weight on what was rated well.  Every reviewer is then scored
against every product in blocks: one task multiplies the factors of a block of
reviewers and a block of products.  The products with the longest factors are
scored first.  The few best of them set a floor for each reviewer, so that of
all other scores only those above it are sorted and leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.operators.ordering import global_ordinal

MIN_PRODUCTS_TO_HOLD_OUT = 5
BLOCK = 4096


def last_products(reviews: DataFrame, min_products: int = MIN_PRODUCTS_TO_HOLD_OUT) -> DataFrame:
    """The product of the latest review date per reviewer of ``min_products`` or more; of ties the largest id."""
    read = reviews.groupBy("customer_id", "product_id").agg(F.max("review_date").alias("review_date"))
    return (read.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("products"), F.max(F.struct("review_date", "product_id")).alias("last"))
        .filter(F.col("products") >= min_products).select("customer_id", F.col("last.product_id").alias("product_id")))


def numbered_pairs(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rated pairs as numbers (``user``, ``item``, ``weight``), and the reviewer and product of each number."""
    users = global_ordinal(reviews.select("customer_id").distinct(), [F.col("customer_id")], "user").select(
        "customer_id", F.col("user").cast("int").alias("user"))
    items = global_ordinal(reviews.select("product_id").distinct(), [F.col("product_id")], "item").select(
        "product_id", F.col("item").cast("int").alias("item"))
    rating = F.least(F.greatest(F.coalesce("star_rating", F.lit(3)), F.lit(1)), F.lit(5))
    pairs = reviews.groupBy("customer_id", "product_id").agg(F.avg(rating).alias("weight"))
    return (pairs.join(users, "customer_id").join(items, "product_id").select(
        "user", "item", F.col("weight").cast("float").alias("weight")), users, items)


def fit_factors(pairs: DataFrame, rank: int = 24, rounds: int = 12, seed: int = 7) -> ALSModel:
    """Factors of reviewers and products from who read what, weighted by rating."""
    return ALS(rank=rank, maxIter=rounds, implicitPrefs=True, alpha=2.0, regParam=0.1, seed=seed,
               userCol="user", itemCol="item", ratingCol="weight").fit(pairs)


def _blocks(factors: DataFrame, name: str, block: Column | None = None) -> DataFrame:
    """Factors in blocks of bounded size, one row each; by id unless ``block`` is given."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        return pd.DataFrame({name: [part["block"].iloc[0]], f"{name}_ids": [part["id"].to_numpy(np.int32).tobytes()],
                             f"{name}_factors": [np.stack(part["features"]).astype(np.float32).tobytes()]})

    blocked = factors.select("id", "features", (
        F.floor(F.col("id") / BLOCK) if block is None else block).alias("block"))
    return blocked.groupBy("block").applyInPandas(pack, f"{name} long, {name}_ids binary, {name}_factors binary")


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Users, items and scores of a pair of blocks; pairs already seen score minus infinity."""
    users, items = np.frombuffer(row.u_ids, np.int32), np.frombuffer(row.i_ids, np.int32)
    scores = _matrix(row.u_factors, users) @ _matrix(row.i_factors, items).T
    if row.seen_users is not None:
        at = np.minimum(np.searchsorted(items, row.seen_items), len(items) - 1)
        here = items[at] == row.seen_items
        scores[np.searchsorted(users, np.asarray(row.seen_users)[here]), at[here]] = -np.inf
    return users, items, scores


def _matrix(factors: bytes, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(factors, np.float32).reshape(len(ids), -1)


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest product of factors per user, without the pairs in ``seen``.

    ``users`` and ``items`` have ``id`` and ``features``, ``seen`` has ``user``
    and ``item``.  Of equal scores the smaller item id comes first.  Returns
    ``user``, ``item``, ``score`` and ``rank``.
    """
    known = seen.groupBy(F.floor(F.col("user") / BLOCK).alias("u")).agg(
        F.collect_list("user").alias("seen_users"), F.collect_list("item").alias("seen_items"))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    longest = items.orderBy(length.desc(), "id").limit(BLOCK)

    def floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, items_, scores = _scores(row)
                floor = np.full(len(ids), -np.inf, np.float32)
                if len(items_) >= k:
                    # Scores of other blocks may be rounded otherwise, by less than this slack.
                    slack = 1e-5 * np.linalg.norm(_matrix(row.u_factors, ids), axis=1) * np.linalg.norm(
                        _matrix(row.i_factors, items_), axis=1).max()
                    floor = np.partition(scores, len(items_) - k, axis=1)[:, len(items_) - k] - slack
                yield pd.DataFrame({"u": [row.u], "floor": [floor.astype(np.float32).tobytes()]})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, items_, scores = _scores(row)
                high = scores >= np.frombuffer(row.floor, np.float32)[:, None]
                of_user, of_item = np.divmod(np.flatnonzero(high), len(items_))
                value = scores[of_user, of_item].astype(np.float64)
                found = pd.DataFrame({"user": ids[of_user], "item": items_[of_item], "score": value})[np.isfinite(value)]
                yield found.sort_values(["user", "score", "item"], ascending=[True, False, True]).groupby("user").head(k)

    readers = _blocks(users, "u").join(known, "u", "left").checkpoint()
    floor = readers.crossJoin(_blocks(longest, "i", F.lit(0))).mapInPandas(floors, "u long, floor binary")
    # Every block of reviewers meets every block of products, without a shuffle of the pairs.
    # Both sides are read once for each partition of the other, so they are written first.
    grid = readers.join(floor, "u").checkpoint().hint("shuffle_replicate_nl").crossJoin(_blocks(items, "i").checkpoint())
    found = grid.mapInPandas(score, "user int, item int, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def recommend(reviews: DataFrame, model_path: str, k: int = 10) -> DataFrame:
    """Ten (``k``) products per reviewer that they have not reviewed; the fitted model is saved.

    Takes reviews with ``customer_id``, ``product_id`` and ``star_rating``
    (NULL counts as 3).  Returns ``customer_id``, ``rank``, ``product_id``
    and ``score``; fewer rows only for reviewers with fewer products left.
    """
    pairs, users, items = numbered_pairs(reviews)
    pairs = pairs.checkpoint()
    if pairs.isEmpty():
        return reviews.sparkSession.createDataFrame([], "customer_id string, rank int, product_id string, score double")
    fit_factors(pairs).write().save(model_path)
    model = ALSModel.load(model_path)
    best = best_unseen(model.userFactors, model.itemFactors, pairs, k)
    return best.join(users, "user").join(items, "item").select("customer_id", "rank", "product_id", "score")
