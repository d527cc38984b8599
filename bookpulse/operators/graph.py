"""Reviewer-product graph: connected components and trust scores.

Both are iterative joins and aggregations over the edge table, with the
working labels or scores checkpointed each round so lineage stays short
and a lost executor only recomputes one round.  Each round joins edges
with one row per node; a node with very many edges (a product with a
third of all reviews) would be a skewed join key, so these joins are
salted by the edge's other end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.skew import salted_join
from bookpulse.session import checkpoint_base


def review_edges(silver: DataFrame) -> DataFrame:
    """Distinct (reviewer, product) links of rows with both ids."""
    return (
        silver.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select(F.col("customer_id").alias("r"), F.col("product_id").alias("p"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every reviewer and product node of a bipartite edge table.

    Each product starts labelled by its own id.  A round has three steps:
    every reviewer takes the smallest label of its products, every product
    the smallest label of its reviewers, and then every product jumps to
    its label's own label (a label is always a product of the same
    component, so this only shortcuts chains).  Labels only decrease, and
    the loop stops when a round changes no product label, leaving every
    node labelled by the smallest product id of its component.  Without
    the jump, rounds would grow with the component diameter; with it, a
    long chain collapses in about logarithmically many rounds.
    """
    checkpoint_base(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    products = edges.select("p").distinct().withColumn("label", F.col("p")).checkpoint(eager=True)
    reviewers = None
    while True:
        reviewers = (
            salted_join(edges, products, ["p"], ["r"]).groupBy("r").agg(F.min("label").alias("label"))
        )
        spread = salted_join(edges, reviewers, ["r"], ["p"]).groupBy("p").agg(
            F.min("label").alias("label"))
        jumped = salted_join(
            spread, spread.select(F.col("p").alias("label"), F.col("label").alias("label2")),
            ["label"], ["p"],
        ).select("p", F.least("label", "label2").alias("label")).checkpoint(eager=True)
        changed = (
            jumped.alias("n").join(products.alias("o"), "p")
            .filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        products = jumped
        if changed == 0:
            break
    reviewers = (
        salted_join(edges, products, ["p"], ["r"]).groupBy("r").agg(F.min("label").alias("label"))
    )
    nodes = (
        reviewers.select(F.lit("reviewer").alias("node_type"), F.col("r").alias("node_id"),
                         F.col("label").alias("component"))
        .unionByName(products.select(F.lit("product").alias("node_type"),
                                     F.col("p").alias("node_id"), F.col("label").alias("component")))
    )
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node_type", "node_id", "component", "component_size")


def trust_scores(silver: DataFrame, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """Reviewer trust and trust-weighted product ratings, computed together.

    Start with trust 1 for every reviewer.  Each round a product's score is
    the trust-weighted mean of its ratings, and a reviewer's trust is
    1 / (1 + mean absolute gap between their ratings and the scores of the
    products they rated): agreeing with consensus raises trust, and the
    consensus leans on trusted reviewers.  Stops when no trust moves by more
    than ``tolerance``, and raises an error if ``rounds`` rounds don't get there.

    Returns one row per node: ``entity`` ('reviewer' or 'product'), ``id``,
    ``ratings`` (ratings behind the score) and ``score`` (trust in (0, 1]
    for reviewers, trusted mean rating for products).  Only rows with a
    rating of 1 to 5 and both ids take part.
    """
    spark = silver.sparkSession
    checkpoint_base(spark)
    r = F.col("star_rating")
    links = (
        silver.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                      & r.between(1, 5))
        .groupBy(F.col("customer_id").alias("rid"), F.col("product_id").alias("pid"),
                 r.cast("double").alias("rating"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    trust = links.select("rid").distinct().withColumn("trust", F.lit(1.0)).checkpoint(eager=True)
    scores = None
    for _ in range(rounds):
        weighted = salted_join(links, trust.select("rid", "trust"), ["rid"], ["pid"])
        scores = (
            weighted.groupBy("pid").agg(
                (F.sum(F.col("trust") * F.col("rating") * F.col("n"))
                 / F.sum(F.col("trust") * F.col("n"))).alias("score"),
                F.sum("n").alias("ratings"))
            .checkpoint(eager=True)
        )
        gaps = salted_join(links, scores.select("pid", "score"), ["pid"], ["rid"]).groupBy("rid").agg(
            (F.sum(F.abs(F.col("rating") - F.col("score")) * F.col("n")) / F.sum("n")).alias("gap"),
            F.sum("n").alias("ratings"))
        new_trust = gaps.select("rid", (F.lit(1.0) / (F.lit(1.0) + F.col("gap"))).alias("trust"),
                                "ratings").checkpoint(eager=True)
        moved = (
            new_trust.alias("a").join(trust.alias("b"), "rid")
            .agg(F.max(F.abs(F.col("a.trust") - F.col("b.trust"))).alias("m")).first()["m"]
        )
        trust = new_trust
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"trust scores still move by {moved} after {rounds} rounds")
    reviewers = trust.select(F.lit("reviewer").alias("entity"), F.col("rid").alias("id"),
                             F.col("ratings").cast("long"), F.col("trust").alias("score"))
    products = scores.select(F.lit("product").alias("entity"), F.col("pid").alias("id"),
                             F.col("ratings").cast("long"), "score")
    return reviewers.unionByName(products)
