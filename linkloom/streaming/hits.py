"""Streaming aggregations over hit count logs."""

from pyspark.sql import DataFrame

from linkloom.operators import hits
from linkloom.sources.feeds import HITS
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import LineStream


class SiteTotals(LineStream):
    """Maintain running line counts and hit totals per site."""

    line_schema = SCHEMAS["hit_lines"]
    line_format = HITS
    result_schema = "site string, prefix string, n_lines bigint, total bigint"
    result_key = ("site",)

    def _updates(self, lines: DataFrame) -> DataFrame:
        return hits.aggregate_by_site(HITS.records(lines))


class HourlyHits(LineStream):
    """Maintain running totals per prefix and hour, updating past hours when late data arrives."""

    line_schema = SCHEMAS["hit_lines"]
    line_format = HITS
    result_schema = (
        "day date, hour int, prefix string, n_lines bigint, total bigint, n_late bigint"
    )
    result_key = ("day", "hour", "prefix")

    def _updates(self, lines: DataFrame) -> DataFrame:
        return hits.aggregate_by_hour(HITS.records(lines, "received_at", "logged_hour"))
