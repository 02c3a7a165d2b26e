"""PageRank on the co-star graph, with edges weighted by the number of shared titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.graph.network import CostarNetwork
from cinelake.operators.joins import lookup
from cinelake.registry import query
from cinelake.sources.catalogue import DataFolder
from cinelake.sources.scratch import materialise, save

DAMPING = 0.85
N_ITERATIONS = 10
# Checkpoint interval. Iterations within one plan reuse a single shuffle of the edges. With a giant
# cast, each iteration reads the previous result several times, so every iteration is materialised.
_ITERATIONS_PER_SAVE = 5


def compute_pagerank(
    network: CostarNetwork, n_iterations: int = N_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``n_links`` and PageRank ``score`` for every actor with a co-star. Scores sum to 1."""
    weighted_degrees = save(
        network.total_per_node(network.pairs, F.col("n_titles"), "strength")
    )
    adjacency = network.pack(network.pairs)
    uniform_score = 1 / max(weighted_degrees.count, 1)
    score_per_weight = (F.col("score") / F.col("strength")).alias("flow")
    next_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias(
        "score"
    )
    scores = weighted_degrees.rows.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, n_iterations + 1):
        normalised_scores = scores.join(weighted_degrees.rows, "node").select(
            "node", score_per_weight
        )
        contributions = (
            lookup(adjacency, normalised_scores, "node")
            .select("flow", F.inline("neighbours"))
            .selectExpr("neighbour AS node", "flow * n_titles AS flow")
        )
        if network.giant:
            contributions = contributions.unionByName(
                network.across_giant(normalised_scores)
            )
        # The graph is undirected, so every node receives a contribution and none is dropped.
        scores = contributions.groupBy("node").agg(next_score)
        if network.giant or iteration % _ITERATIONS_PER_SAVE == 0:
            scores = materialise(scores)
    actor_scores = scores.join(network.degrees, "node").join(network.actors, "node")
    return actor_scores.select("nconst", "n_links", "score")


@query
def costar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score actors' influence by PageRank in the co-star graph rather than by credit count."""
    return compute_pagerank(CostarNetwork(DataFolder(spark, data_dir).credits))
