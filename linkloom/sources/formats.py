"""Line formats that parse a `line` column into typed records, for both batch and streaming DataFrames."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import strict_json
from linkloom.functions.text import evaluate_once, split_fields, parse_strict_integer
from linkloom.scratch import stage


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match its format."""


class Field(NamedTuple):
    name: str
    data_type: str = "string"
    required: bool = True
    member: str | None = None
    """The JSON key for this field, if it differs from `name`."""


@dataclass(frozen=True, kw_only=True)
class LineFormat(ABC):
    """Schema and parser for one feed. If the input has a `feed` column, lines from other feeds are ignored."""

    feed: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def own_lines(self, lines: DataFrame) -> DataFrame:
        return (
            lines.filter(F.col("feed") == self.feed)
            if "feed" in lines.columns
            else lines
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return the lines with their typed fields and a rejection `reason`, which is null for valid lines."""
        return self._parse(self.own_lines(lines)).select(
            *lines.columns, *self.names, "reason"
        )

    def records(self, lines: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return any `passthrough_columns` followed by the parsed fields, for valid lines only."""
        return (
            self.parse(lines)
            .filter(F.col("reason").isNull())
            .select(*passthrough_columns, *self.names)
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines unchanged, each with its rejection `reason`."""
        return self.parse(lines).filter(F.col("reason").isNotNull()).drop(*self.names)

    def load(
        self,
        spark: SparkSession,
        path: str,
        quarantine: str | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read headerless text files as records, parsing them once into a columnar copy in scratch storage.

        Malformed lines are written to `quarantine`, which must be a new directory. If it is not set, the load is
        strict and raises `MalformedLineError` before any record is used. All fields are validated, even if
        `columns` selects only a subset.
        """
        is_rejected = F.col("reason").isNotNull()
        output_columns = columns or self.names
        parsed_df = self.parse(read_lines(spark, path))
        parsed_df = stage(
            parsed_df.select(
                F.when(is_rejected, F.col("line")).alias("line"),
                *output_columns,
                "reason",
            )
        )
        rejected_df = parsed_df.filter(is_rejected).drop(*output_columns)
        if quarantine is not None:
            rejected_df.write.parquet(quarantine)
        elif (reject := rejected_df.first()) is not None:
            raise MalformedLineError(
                f"Feed {self.feed} in {path}: {reject.reason}: {reject.line!r}"
            )
        return parsed_df.filter(~is_rejected).select(*output_columns)

    @abstractmethod
    def _parse(self, lines: DataFrame) -> DataFrame:
        """Add the parsed field columns and the `reason` column."""

    def _lacks_required_field(self) -> Column:
        return reduce(
            or_,
            (F.col(field.name).isNull() for field in self.fields if field.required),
            F.lit(False),
        )


@dataclass(frozen=True, kw_only=True)
class DelimitedFormat(LineFormat):
    """Parse delimited fields by position, without quote handling or trimming. Extra fields are ignored.

    Spark's CSV reader would strip quotes and turn empty fields into nulls, so lines are split
    instead. The rejection reason is either `short` or `bad_number`.
    """

    separator: str

    def _parse(self, lines: DataFrame) -> DataFrame:
        parts = F.col("_parts")
        values = {
            field.name: self._value(F.get(parts, i), field)
            for i, field in enumerate(self.fields)
        }
        is_short = F.size(parts) < sum(field.required for field in self.fields)
        return (
            lines.withColumn(
                "_parts", evaluate_once(split_fields(F.col("line"), self.separator))
            )
            .withColumns(values)
            .withColumn(
                "reason",
                F.when(is_short, "short").when(
                    self._lacks_required_field(), "bad_number"
                ),
            )
        )

    @staticmethod
    def _value(text: Column, field: Field) -> Column:
        if field.data_type != "string":
            return parse_strict_integer(text, field.data_type)
        return text if field.required else F.nullif(text, F.lit(""))


@dataclass(frozen=True, kw_only=True)
class JsonLinesFormat(LineFormat):
    """Parse JSON Lines fields by key. Extra keys are ignored.

    The rejection reason is `corrupt` if the line is not a single JSON object, or `bad_member` if a
    required field is missing, null or of the wrong type.
    """

    def write(self, records: DataFrame, path: str) -> None:
        """Write records to a new directory as JSON Lines files that `load` can read."""
        records.select(
            *(
                F.col(field.name).alias(field.member or field.name)
                for field in self.fields
            )
        ).write.json(path)

    def _parse(self, lines: DataFrame) -> DataFrame:
        parts = F.col("_parts")
        raw_values = strict_json.extract_json_values(
            F.col("line"), [field.member or field.name for field in self.fields]
        )
        values = {
            field.name: strict_json.cast_json_value(parts[i], field.data_type)
            for i, field in enumerate(self.fields)
        }
        return (
            lines.withColumn("_parts", evaluate_once(raw_values))
            .withColumns(values)
            .withColumn(
                "reason",
                F.when(parts.isNull(), "corrupt").when(
                    self._lacks_required_field(), "bad_member"
                ),
            )
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame with a single `line` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def discover_json_schema(lines: DataFrame) -> DataFrame:
    """Count JSON lines by feed, top-level key and value type, given the columns (feed, line).

    Unlike schema inference, this keeps type conflicts visible. A line that is not a single JSON object
    is counted with field '' and kind 'corrupt'.
    """
    members = F.col("members")
    is_corrupt = F.col("is_corrupt")
    json_type = F.when(is_corrupt, "corrupt").otherwise(
        strict_json.json_type_of(F.col("value"))
    )
    return (
        lines.select(
            "feed", evaluate_once(strict_json.members(F.col("line"))).alias("members")
        )
        .withColumn("is_corrupt", members.isNull())
        .select("feed", is_corrupt, F.inline_outer(members))
        .filter(is_corrupt | F.col("name").isNotNull())
        .groupBy(
            "feed",
            F.coalesce("name", F.lit("")).alias("field"),
            json_type.alias("kind"),
        )
        .agg(F.count("*").alias("n_lines"))
    )
