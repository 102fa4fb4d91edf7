"""Vector normalization and metrics that compare two vectors over their shared terms."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from linkloom.operators.summaries import with_group_aggregates

# Powers of two scale a float exactly. These keep squares from overflowing or underflowing (Blue, 1978).
_EXTREME, _RESCUE = 2.0**400, 2.0**600

# Scaling unit vector coordinates by this factor lets even very small ones be squared without underflow.
RESCALE_FACTOR = 2.0**500


def normalize(vectors: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add the L1-normalized (`share`) and L2-normalized (`unit`) value of each weight.

    Both are accurate for any finite weights: sums are computed at three scales, and the maximum weight selects one.
    If each vector fits in a task, pass a `window` partitioned by vector to avoid a join.
    """
    weight = F.col("weight")

    def per_vector(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    def scaled_norms(scale: float) -> Column:
        x = weight * scale
        l1_norm = per_vector(F.sum(x))
        l2_norm = F.sqrt(per_vector(F.sum(x * x)))
        return F.struct(
            F.lit(scale).alias("scale"), l1_norm.alias("total"), l2_norm.alias("length")
        )

    max_weight = per_vector(F.max(weight))
    norms = (
        F.when(max_weight > _EXTREME, scaled_norms(1 / _RESCUE))
        .when(max_weight < 1 / _EXTREME, scaled_norms(_RESCUE))
        .otherwise(scaled_norms(1.0))
    )
    with_norms = (
        vectors.withColumn("sums", norms)
        if window
        else with_group_aggregates(vectors, ["item"], sums=norms)
    )
    return with_norms.selectExpr(
        "item",
        "term",
        "weight",
        "weight * sums.scale / sums.total AS share",
        "weight * sums.scale / sums.length AS unit",
    )


def cap_at_one(score: Column) -> Column:
    """Cap a score at 1. Unlike `least`, this preserves nulls."""
    return F.when(score > 1, 1.0).otherwise(score)


def unit_dot(x: Column, y: Column) -> Column:
    """Compute the dot product of two unit vectors."""
    return cap_at_one(F.sum(x * y))


def cosine(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity from the dot product and the two squared norms."""
    return cap_at_one(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))


def shared_cosine(x: Column, y: Column) -> Column:
    """Compute the cosine similarity of unit vectors over their shared terms only. A single shared term scores 1."""
    x, y = x * RESCALE_FACTOR, y * RESCALE_FACTOR
    return cosine(F.sum(x * y), F.sum(x * x), F.sum(y * y))


def divergence(x: Column, y: Column) -> Column:
    """Compute the sum of `x * ln(x / y)`, even when the ratio would overflow or underflow.

    The ratio is used where possible, because subtracting two close logarithms causes catastrophic cancellation.
    """
    log_ratio = F.when((x / y).between(1 / _RESCUE, _RESCUE), F.ln(x / y)).otherwise(
        F.ln(x) - F.ln(y)
    )
    return F.sum(x * log_ratio)


class Metric(NamedTuple):
    coordinate: str
    """A SQL expression over the columns of normalized vectors."""

    score: Callable[[Column, Column], Column]
    """An aggregate over the coordinates of the two vectors."""

    symmetric: bool = True

    def view(self, vectors: DataFrame) -> DataFrame:
        """Return the normalized vectors with this metric's coordinate as the `weight` column."""
        return vectors.select("item", "term", F.expr(self.coordinate).alias("weight"))


BHATTACHARYYA = Metric("sqrt(share)", unit_dot)
COSINE = Metric("unit", unit_dot)
SHARED_COSINE = Metric("unit", shared_cosine)
SHARED_TERMS = Metric("unit", lambda x, y: F.count("*"))
KULLBACK_LEIBLER = Metric("weight", divergence, symmetric=False)
