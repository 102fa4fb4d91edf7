"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.components import relabel
from linkloom.operators.graph.edges import nodes, reverse
from linkloom.operators.graph.index import EdgeIndex
from linkloom.scratch import Staged, stage

# A node's score is its raw sum x raised to this exponent, divided by the L2 norm of all raw sums.
SCALING_EXPONENTS = {"sqrt_ratio": 0.5, "l2": 1.0}

HALF_STEPS_PER_CHECKPOINT = 5


def compute_hits_scores(
    edges: DataFrame, iterations: int = 10, scaling: str = "sqrt_ratio"
) -> DataFrame:
    """Return (node, hub, authority) for staged, distinct edges.

    `hub` is null for nodes with no outgoing edges, and `authority` is null for nodes with no incoming edges.

    'l2' is the standard normalization, `x / sqrt(sum(x^2))`. 'sqrt_ratio' is `sqrt(x / sum(x^2))`, which
    reduces the dominance of the densest community and can change the ranking.

    Normalization multiplies all scores by the same factor, so it is deferred across the half-steps between
    checkpoints. The sums of squares that determine the factor are propagated along the edges and aggregated
    during the checkpoint write.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    exponent = SCALING_EXPONENTS[scaling]
    node_ids = stage(nodes(edges).withColumn("number", F.monotonically_increasing_id()))
    edges = stage(relabel(edges, node_ids))

    def run_half_steps(
        scores: DataFrame, indexes: list[EdgeIndex]
    ) -> tuple[DataFrame, Staged]:
        square_cols: list[str] = []
        for index in indexes:
            # The direction alternates, so a node's incoming message count is its out-degree in the next half-step.
            carried_aggs = [f"sum({name}) / count(*) AS {name}" for name in square_cols]
            square_cols.append(f"squares{len(square_cols)}")
            aggs = (
                f"pow(sum(score), {exponent}D) AS score",
                f"pow(sum(score), 2) / count(*) AS {square_cols[-1]}",
            )
            messages = index.send(scores).groupBy(F.expr("dst AS node"))
            scores = messages.agg(
                *map(F.expr, [*aggs, *carried_aggs, "count(*) AS degree"])
            )
        checkpoint = Staged(
            scores, **{name: F.expr(f"sum({name} * degree)") for name in square_cols}
        )
        factor = 1.0
        for name in square_cols:
            factor = (
                factor ** (exponent - 1) / (checkpoint.measured[name] or 1.0) ** 0.5
            )
        return (
            checkpoint.rows.select("node", (F.col("score") * factor).alias("score")),
            checkpoint,
        )

    authorities = edges.selectExpr("src AS node", "1D AS score").distinct()
    previous_checkpoint = None
    with EdgeIndex(edges) as forward, EdgeIndex(reverse(edges)) as backward:
        steps = ([forward, backward] * iterations)[:-1]
        for offset in range(0, len(steps), HALF_STEPS_PER_CHECKPOINT):
            authorities, checkpoint = run_half_steps(
                authorities, steps[offset : offset + HALF_STEPS_PER_CHECKPOINT]
            )
            if previous_checkpoint:
                previous_checkpoint.folder.remove()
            previous_checkpoint = checkpoint
        hubs, _ = run_half_steps(authorities, [backward])
    with_hub_scores = node_ids.join(hubs.toDF("number", "hub"), "number", "left")
    return with_hub_scores.join(
        authorities.toDF("number", "authority"), "number", "left"
    ).drop("number")
