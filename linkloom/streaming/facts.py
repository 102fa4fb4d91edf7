"""Streaming deduplication and pattern matching for triples."""

import pickle
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from linkloom.operators.facts import TRIPLE
from linkloom.operators.facts.patterns import Pattern, bindings
from linkloom.sources.commits import CommitTable
from linkloom.sources.feeds import FACTS
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import LineStream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTS_PER_BUCKET = 2000


class NewFacts(LineStream):
    """Deduplicate incoming triples and emit only those that are not among the stored facts.

    The first micro-batch loads the stored facts into Spark's state store, hashed into buckets of about
    `FACTS_PER_BUCKET` facts with one compressed state entry each. Later batches read no tables, only the
    buckets that their triples hash to. The bucket count is fixed on first start, so set `expected` to the
    expected number of facts if it will far exceed the number initially stored.
    """

    line_schema = SCHEMAS["fact_lines"]
    line_format = FACTS
    result_schema = SCHEMAS["facts"]

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        home: str,
        stored: DataFrame,
        expected: int = 2_000_000,
    ):
        super().__init__(spark, inbox, home)
        self.stored, self.expected = stored, expected
        self.known = CommitTable(spark, f"{home}/stored", self.result_schema)
        self.layout = CommitTable(spark, f"{home}/layout", "buckets bigint")

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        self.known.commit(self.stored.select(*TRIPLE).dropna(), number=0)
        bucket_count_expr = (
            f"greatest(count(*), {self.expected}) div {FACTS_PER_BUCKET} + 1 AS buckets"
        )
        self.layout.commit(self.known.read().selectExpr(bucket_count_expr), number=0)
        return super().start(every)

    def _updates(self, lines: DataFrame) -> DataFrame:
        # Incoming terms never contain tabs, so an incoming triple's key cannot collide with another triple's.
        triple_key = F.concat_ws("\t", *TRIPLE).cast("binary").alias("triple")
        incoming_df = (
            FACTS.records(lines)
            .select(triple_key)
            .mapInArrow(_deduplicate_batches, "triple binary")
        )
        stored_df = self.known.read_stream().select(
            triple_key, F.lit(True).alias("is_stored")
        )
        combined_df = stored_df.union(incoming_df.withColumn("is_stored", F.lit(False)))
        bucketed_df = combined_df.withColumn(
            "bucket",
            F.pmod(F.xxhash64("triple"), F.lit(self.layout.read().first().buckets)),
        )
        new_triples_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
            _emit_new_triples,
            "triple binary",
            "known binary",
            self.output_mode,
            "NoTimeout",
        )
        terms_df = new_triples_df.select(
            F.split(F.col("triple").cast("string"), "\t").alias("terms")
        )
        return terms_df.select(
            *(F.col("terms")[i].alias(name) for i, name in enumerate(TRIPLE))
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew, since the shuffle sends all copies of a triple to one task."""
    for batch in batches:
        yield pa.record_batch({"triple": batch["triple"].unique()})


def _emit_new_triples(
    bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = pickle.loads(zlib.decompress(state.get[0])) if state.exists else set()
    incoming = set()
    initial_count = len(seen)
    for chunk in chunks:
        triples = chunk["triple"].to_numpy()
        is_stored = chunk["is_stored"].to_numpy(bool)
        seen.update(triples[is_stored])
        incoming.update(triples[~is_stored])
    new_triples = incoming - seen
    seen |= new_triples
    if len(seen) > initial_count:
        state.update((zlib.compress(pickle.dumps(seen), 1),))
    if new_triples:
        yield pd.DataFrame({"triple": list(new_triples)})


class PatternMatches(LineStream):
    """Run a stream-stream join of two triple patterns, emitting each matching pair of lines once both have arrived.

    Output rows contain `first_line_id`, `second_line_id` and one column per variable. Matches of `first` are
    salted across `salts` state partitions and matches of `second` are replicated to all of them, so pass the
    more selective pattern as `second`. `salts` must not change once the stream has a checkpoint.
    """

    line_schema = SCHEMAS["fact_lines"]
    line_format = FACTS
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        home: str,
        first: Pattern,
        second: Pattern,
        salts: int = 32,
    ):
        super().__init__(spark, inbox, home)
        self.first = first
        self.second = second
        self.salts = salts
        variables = dict.fromkeys(
            term for term in (*first, *second) if term.startswith("?")
        )
        self.shared = [
            term[1:] for term in variables if term in first and term in second
        ]
        if not self.shared:
            raise ValueError("The two patterns must share a variable.")
        columns_ddl = ", ".join(f"`{term[1:]}` string" for term in variables)
        self.result_schema = (
            f"first_line_id bigint, second_line_id bigint, {columns_ddl}"
        )

    def _updates(self, lines: DataFrame) -> DataFrame:
        facts_df = FACTS.records(lines, "line_id")
        first_df = bindings(facts_df, self.first, "line_id").withColumnRenamed(
            "line_id", "first_line_id"
        )
        second_df = bindings(facts_df, self.second, "line_id").withColumnRenamed(
            "line_id", "second_line_id"
        )
        salted_df = first_df.withColumn(
            "_salt", F.pmod(F.hash("first_line_id"), self.salts)
        )
        replicated_df = second_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )
        return salted_df.join(replicated_df, [*self.shared, "_salt"])
