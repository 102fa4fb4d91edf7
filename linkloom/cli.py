"""Run a job, a stream or a named query from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from linkloom import scratch
from linkloom.jobs import (
    fact_quality,
    hit_log,
    knowledge_graph,
    link_analysis,
    loads,
    people_sql,
    social_graph,
    topic_reports,
    training,
)
from linkloom.jobs.output import OutputWriter
from linkloom.plans.catalog import discover_queries
from linkloom.session import build_session
from linkloom.streaming import facts, hits, links, social, topics


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a named query over a directory of tables and write the result to `output/<name>`."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. There are: {', '.join(sorted(queries))}."
        )
    return OutputWriter(spark, output).write(name, queries[name](spark, tables))


JOBS = {
    "query": run_query,
    "roll-up-hits": hit_log.roll_up_hits,
    "report-spikes": hit_log.report_spikes,
    "query-people": people_sql.query_people,
    "answer-patterns": knowledge_graph.answer_patterns,
    "encode-facts": knowledge_graph.encode_facts,
    "discover-schema": knowledge_graph.discover_schema,
    "check-constraints": fact_quality.check_constraints,
    "infer-facts": fact_quality.infer_facts,
    "clean-facts": fact_quality.clean_facts,
    "analyze-links": link_analysis.analyze_links,
    "settle-ranks": link_analysis.settle_ranks,
    "refresh-ranks": link_analysis.refresh_ranks,
    "map-bowtie": link_analysis.map_bowtie,
    "describe-social-graph": social_graph.describe_social_graph,
    "extract-backbone": social_graph.extract_backbone,
    "find-similar-topics": topic_reports.find_similar_topics,
    "trace-topic-lineages": topic_reports.trace_topic_lineages,
    "write-catalog": topic_reports.write_catalog,
    "report-coherence": topic_reports.report_coherence,
    "load-hits": loads.load_hits,
    "merge-facts": loads.merge_facts,
    "upsert-persons": loads.upsert_persons,
    "replace-periods": loads.replace_periods,
    "publish-topic-model": training.publish_topic_model,
    "complete-facts": training.complete_facts,
}

STREAMS = {
    "stream-site-totals": hits.SiteTotals,
    "stream-hourly-hits": hits.HourlyHits,
    "stream-new-facts": facts.NewFacts,
    "stream-pattern-matches": facts.PatternMatches,
    "stream-link-degrees": links.LinkDegrees,
    "stream-link-components": links.LinkComponents,
    "stream-neighbor-mean-age": social.NeighborMeanAge,
    "stream-topic-successors": topics.TopicSuccessors,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or stream and one option per parameter."""
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, target in (JOBS | STREAMS).items():
        description = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(target).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if name in STREAMS:
            subparser.add_argument(
                "--every",
                help="keep running and look for files this often, such as '1 minute'",
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            help="rows to print of each result (default: 10)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"linkloom {args.command}")
    with scratch.scope():
        if args.command in STREAMS:
            stream = _call_with_options(STREAMS[args.command], spark, args)
            stream.run(args.every)
            results = stream.result()
        else:
            results = _call_with_options(JOBS[args.command], spark, args)
        for name, df in (
            results if isinstance(results, dict) else {"result": results}
        ).items():
            print(name)
            df.show(args.show, truncate=60)


def _accepts_type(parameter: inspect.Parameter, expected_type: type) -> bool:
    return parameter.annotation is expected_type or (
        isinstance(parameter.annotation, UnionType)
        and expected_type in get_args(parameter.annotation)
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    if _accepts_type(parameter, bool):
        parser.add_argument(flag, action="store_true")
    elif _accepts_type(parameter, DataFrame):
        parser.add_argument(flag, required=True, metavar="PARQUET")
    elif arg_type := next(
        (t for t in (str, int, float) if _accepts_type(parameter, t)), None
    ):
        help_text = None if required else f"default: {parameter.default}"
        parser.add_argument(
            flag,
            type=arg_type,
            required=required,
            default=parameter.default,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag,
            type=json.loads,
            required=required,
            default=parameter.default,
            metavar="JSON",
        )


def _call_with_options(target: Callable, spark: SparkSession, args: argparse.Namespace):
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif _accepts_type(parameter, DataFrame):
            kwargs[name] = spark.read.parquet(getattr(args, name))
        else:
            kwargs[name] = getattr(args, name)
    return target(**kwargs)
