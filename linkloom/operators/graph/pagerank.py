"""PageRank (Brin and Page, 1998). Ranks are not normalized, and the rank of dangling nodes is not redistributed."""

from collections.abc import Container

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkloom.operators.graph.fixed_point import solve_ranks
from linkloom.operators.graph.index import EdgeIndex
from linkloom.operators.summaries import with_group_aggregates
from linkloom.scratch import Staged, stage
from linkloom.sources.commits import CommitTable

UPDATES_PER_CHECKPOINT = 5


class PageRank(EdgeIndex):
    """Iterative PageRank over distinct edges. Ranks are DataFrames of (node, rank).

    A node splits its rank evenly across its outgoing edges, or in proportion to the `weight` column, whose values
    must be positive.
    """

    def __init__(
        self, edges: DataFrame, damping: float = 0.85, weight: str | None = None
    ):
        if not 0 < damping < 1:
            raise ValueError("Damping lies strictly between 0 and 1.")
        weighted = edges.select(
            "src", "dst", (F.col(weight) if weight else F.lit(1)).alias("weight")
        )
        totals = with_group_aggregates(weighted, ["src"], total=F.sum("weight"))
        self.damping = damping
        self.shares = stage(
            totals.select(
                "src", "dst", (F.col("weight") / F.col("total")).alias("share")
            )
        )
        super().__init__(self.shares)

    def start(self) -> DataFrame:
        """Return the initial ranks: 1 for every node with an outgoing edge."""
        return (
            self.shares.select(F.col("src").alias("node"))
            .distinct()
            .withColumn("rank", F.lit(1.0))
        )

    def update(
        self, ranks: DataFrame, restart: DataFrame | None = None, times: int = 1
    ) -> DataFrame:
        """Lazily apply `times` rank updates.

        The teleport term (1 - damping) goes to the nodes in `restart`. By default it goes only to nodes
        with an incoming edge from a ranked node, and all other nodes are dropped from the result.
        """
        contribution = (self.damping * F.col("share") * F.col("rank")).alias("rank")
        for _ in range(times):
            contributions = self.send(ranks).select(
                F.col("dst").alias("node"), contribution
            )
            if restart is None:
                ranks = contributions.groupBy("node").agg(
                    (1 - self.damping + F.sum("rank")).alias("rank")
                )
            else:
                contributions = contributions.union(
                    restart.select("node", F.lit(1 - self.damping))
                )
                ranks = contributions.groupBy("node").agg(F.sum("rank").alias("rank"))
        return ranks

    def ranks(
        self,
        updates: int,
        initial: DataFrame | None = None,
        restart: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ranks after a fixed number of updates, beginning from `start` or from saved `initial` ranks."""
        ranks = self.start() if initial is None else initial.select("node", "rank")
        checkpoint = None
        for n_completed in range(0, updates, UPDATES_PER_CHECKPOINT):
            next_ranks = self.update(
                ranks, restart, min(UPDATES_PER_CHECKPOINT, updates - n_completed)
            )
            checkpoint = (
                checkpoint.replaced_by(next_ranks) if checkpoint else Staged(next_ranks)
            )
            ranks = checkpoint.rows
        return ranks

    def personalized(self, seeds: DataFrame, updates: int) -> DataFrame:
        """Compute personalized PageRank: seed nodes start with rank 1, and only they receive the teleport term."""
        seeds = stage(seeds.select("node").distinct())
        return self.ranks(
            updates, initial=seeds.withColumn("rank", F.lit(1.0)), restart=seeds
        )

    def solve(self, accuracy: float = 1e-3) -> DataFrame:
        """Solve for the fixed point, to a relative error of `accuracy`, with the teleport term applied to every node.

        Let `floor` be the ranks after one batch of updates starting from zero. The exact ranks are the sum of
        `floor` propagated through all later batches, and the error is the same sum over one batch's change. So
        once no rank changes by more than `accuracy * floor`, no rank has a relative error above `accuracy`.
        """
        return solve_ranks(self.shares, self.damping, accuracy, UPDATES_PER_CHECKPOINT)


class RankHistory:
    """Snapshots of the ranks after each update, saved under `path` so an interrupted run can resume.

    Histories are keyed by a checksum of the graph, so a changed graph never resumes from stale ranks.
    Without a path, scratch storage retains only the last two updates and those listed in `keep`.
    """

    def __init__(
        self, pagerank: PageRank, path: str | None = None, keep: Container[int] = ()
    ):
        shares = pagerank.shares
        edge_hash = F.xxhash64("src", "dst", "share", F.lit(pagerank.damping), "end")
        endpoints = shares.select(
            "*", F.posexplode(F.array("src", "dst")).alias("end", "node")
        )
        self.n_nodes, checksum = endpoints.agg(
            F.count_distinct("node"), F.hex(F.bit_xor(edge_hash))
        ).first()
        self._pagerank, self._keep = pagerank, keep
        self._table = path and CommitTable(
            shares.sparkSession, f"{path}/graph-{checksum}", pagerank.start().schema
        )
        self._n_saved = self._table.next_number() if self._table else 0
        self._staged: dict[int, Staged] = {}
        self._totals: dict[int, float | None] = {}

    def after(self, updates: int) -> DataFrame:
        """Return the ranks after the given number of updates, computing only the snapshots not yet saved."""
        self._save_through(updates)
        return (
            self._table.read(as_of=updates)
            if self._table
            else self._staged[updates].rows
        )

    def settle(
        self,
        tolerance: float = 1e-3,
        max_updates: int = 100,
        node_by_node: bool = False,
    ) -> int:
        """Iterate until the ranks change by at most `tolerance` per node, and return the number of updates.

        By default, convergence is measured on the total rank, so increases and decreases cancel out. With
        `node_by_node`, it is measured on the sum of absolute per-node changes (the L1 norm).
        """
        for updates in range(max_updates):
            if node_by_node and updates:
                signed_ranks = self.after(updates).union(
                    self.after(updates - 1).select("node", -F.col("rank"))
                )
                delta = (
                    signed_ranks.groupBy("node")
                    .agg(F.sum("rank").alias("net"))
                    .agg(F.sum(F.abs("net")))
                    .first()[0]
                )
            else:
                delta = abs(
                    self._total(updates)
                    - (self._total(updates - 1) if updates else 0.0)
                )
            if (delta or 0.0) <= tolerance * self.n_nodes:
                return updates
        return max_updates

    def _save_through(self, updates: int) -> None:
        while (iteration := self._n_saved) <= updates:
            ranks = (
                self._pagerank.update(self.after(iteration - 1))
                if iteration
                else self._pagerank.start()
            )
            ranks = ranks.observe(
                observation := Observation(), F.sum("rank").alias("total")
            )
            if self._table:
                self._table.commit(ranks, snapshot=True)
            else:
                self._staged[iteration] = Staged(ranks)
                if iteration >= 2 and iteration - 2 not in self._keep:
                    self._staged.pop(iteration - 2).folder.remove()
            self._totals[iteration], self._n_saved = (
                observation.get["total"],
                iteration + 1,
            )

    def _total(self, updates: int) -> float:
        self._save_through(updates)
        if updates not in self._totals:
            self._totals[updates] = self.after(updates).agg(F.sum("rank")).first()[0]
        return self._totals[updates] or 0.0


def compute_rank_drift(early: DataFrame, late: DataFrame) -> DataFrame:
    """Return (node, early, late, drift) for each node in `early`; `late` and `drift` are null if it has no late rank."""
    joined = early.withColumnRenamed("rank", "early").join(
        late.withColumnRenamed("rank", "late"), "node", "left"
    )
    return joined.withColumn("drift", F.abs(F.col("early") - F.col("late")))
