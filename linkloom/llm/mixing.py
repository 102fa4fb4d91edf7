"""Resampling a corpus so that its domains have target shares of the tokens. Built-in functions only.

Nobody knows the domain of most documents, and some lie between domains. A naive Bayes classifier, learned from
a labelled table, therefore gives each document a posterior `p` over the domains. A document of `n` tokens that
is drawn at rate `r` then adds `r * n * p[d]` expected tokens to domain `d`, and projected gradient descent fits
the non-negative rates to the targets by least squares. Every step is a pass over the corpus's posteriors, so each
pass tries several step lengths, with and without momentum, and the best is taken.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.columns import DOC_KEY, doc_key_columns, once, select_by_doc_key
from linkloom.llm.staging import distilled
from linkloom.scratch import Staged, stage

WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 256

# The (step length, share of the last step that is added) that a pass tries. The first is the plain step.
MOVES = [(4.0**power, momentum) for momentum in (0.0, 1.0, 4.0) for power in range(6)]

_STEPS_PER_STAGE = 8

# A target counts as met within this share of all the tokens.
_TARGET_TOLERANCE = 0.01


class MixtureTargetError(UserWarning):
    """The corpus cannot give some domain its share. The message has each domain's target and reached tokens."""


@dataclass(frozen=True)
class DomainClassifier:
    """For the sorted `domains`: their `log_priors`, and a table (bucket, log_likelihoods) of hashed words."""

    domains: list[str]
    log_priors: list[float]
    words: DataFrame


def train_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Count the words of all rows (text, domain) in which neither is null.

    Raises ValueError beyond `MOST_DOMAINS`, which with `WORD_BUCKETS` bounds the model for broadcasting.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).dropna()
    tokens = labelled.select("domain", F.posexplode(_split_words()).alias("at", "word"))
    tallies = F.count("*").alias("n_words"), F.count_if(F.col("at") == 0).alias(
        "n_texts"
    )
    counts = stage(tokens.groupBy("domain", _bucket()).agg(*tallies))
    sizes = sorted(
        counts.groupBy("domain").sum("n_words", "n_texts").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")

    def log_likelihood(domain: str, n_words: int) -> Column:
        count = F.sum(F.when(F.col("domain") == domain, F.col("n_words")).otherwise(0))
        return F.log(0.99 * count / n_words + 0.01 / WORD_BUCKETS)

    columns = F.array(
        *(log_likelihood(domain, n_words) for domain, n_words, _ in sizes)
    ).cast("array<double>")
    words = counts.groupBy("bucket").agg(columns.alias("log_likelihoods"))
    return DomainClassifier(
        [size[0] for size in sizes], [math.log(size[2]) for size in sizes], words
    )


@distilled
def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    tokens: int | None = None,
    most_repeats: float = math.inf,
    tolerance: float = 1e-4,
    most_steps: int = 500,
    seed: int = 0,
) -> DataFrame:
    """One row for each different (doc_id, text): its address, `doc_id`, `n_tokens`, `posteriors`, `rate`, `copies`.

    `weights` are the relative shares of the domains, equal by default; a domain that they omit has share 0,
    and one that the classifier lacks raises ValueError. `tokens` is the size of the mixture, by default that of
    the corpus. Tokens are runs of letters and digits. Repeated rows are one document.

    Rates are non-negative. They have no upper bound unless `most_repeats` sets one, and a target beyond that is
    approached, not met. The fit ends when a plain step moves no domain by more than `tolerance` of the tokens, or
    after `most_steps`. `copies` is the rate rounded up or down at random, repeatably for a `seed`. A text without
    tokens has rate 0. A classifier without domains gives all other texts the same rate. If a domain ends further
    from its target than a hundredth of the tokens, a `MissedTarget` warning says so.
    """
    domains = classifier.domains
    weights = dict.fromkeys(domains, 1.0) if weights is None else weights
    if weights.keys() - domains or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            f"Weights must be non-negative, and for some of the domains {domains}."
        )
    if domains and not sum(weights.values()):
        raise ValueError("Some domain needs a positive weight.")

    state = Staged(
        _classify_domains(docs, classifier),
        n_tokens=F.sum("n_tokens"),
        supply=_totals("1D", len(domains)),
    )
    available = state.measured["n_tokens"] or 0
    tokens = available if tokens is None else tokens
    targets = [
        tokens * weights.get(domain, 0) / sum(weights.values()) for domain in domains
    ]
    rated = state.rows.withColumn(
        "rate", F.when(F.col("n_tokens") > 0, tokens / max(available, 1)).otherwise(0.0)
    )

    reached = (
        [tokens / available * own for own in state.measured["supply"]]
        if available
        else []
    )
    if reached:
        rated, reached = _fit_sampling_rates(
            state, rated, reached, targets, most_repeats, tolerance * tokens, most_steps
        )
    outcome = dict(zip(domains, zip(targets, reached, strict=False), strict=False))
    if any(
        abs(now - wanted) > _TARGET_TOLERANCE * tokens
        for wanted, now in outcome.values()
    ):
        figures = ", ".join(
            f"{domain} {now:.0f} of {wanted:.0f}"
            for domain, (wanted, now) in outcome.items()
        )
        warnings.warn(
            f"The mixture misses its targets, in tokens: {figures}.",
            MixtureTargetError,
            stacklevel=3,
        )

    draw = F.pmod(F.xxhash64(F.lit(seed), *DOC_KEY), F.lit(1 << 32)) / (1 << 32)
    named = F.map_from_arrays(F.lit(domains).cast("array<string>"), "posteriors")
    return rated.withColumns(
        {"posteriors": named, "copies": F.floor(F.col("rate") + draw)}
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document as many times as a plan says, numbered from 1 by `copy`. Of repeated rows, one is drawn."""
    drawn = select_by_doc_key(
        docs,
        plan.filter("copies > 0").select(*DOC_KEY, "copies"),
        lambda row: {"copy": row["copies"]},
    )
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def _fit_sampling_rates(
    state: Staged,
    rated: DataFrame,
    reached: list[float],
    targets: list[float],
    most_repeats: float,
    least_move: float,
    most_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Improve the `rate` of the rows of `state`. Returns them, and the tokens that each domain has then reached.

    The loss is the sum of (total - target)^2 / supply over the domains, and distances between rates are weighted
    by tokens. Posteriors add up to 1, so its curvature is at most 1 and the plain step never overshoots. But where
    domains overlap, plain steps alone would need hundreds of passes.
    """
    supply = [max(own, 1.0) for own in state.measured["supply"]]

    def excess(totals: list[float]) -> list[float]:
        return [
            (now - wanted) / own
            for now, wanted, own in zip(totals, targets, supply, strict=True)
        ]

    def loss(totals: list[float]) -> float:
        return sum(
            own * over**2 for own, over in zip(supply, excess(totals), strict=True)
        )

    def moved(length: Column | float, momentum: Column | float) -> Column:
        free = (
            F.col("rate")
            - length * F.col("slope")
            + momentum * (F.col("rate") - F.col("last_rate"))
        )
        return F.least(F.greatest(free, F.lit(0.0)), F.lit(most_repeats))

    every_move = F.posexplode(F.lit(list(map(list, MOVES)))).alias("choice", "move")
    tried_rate = moved(F.col("move")[0], F.col("move")[1])
    totals = _totals("rate", len(targets))
    rated = rated.withColumn("last_rate", F.col("rate"))
    for step in range(1, most_steps + 1):
        rated = rated.withColumn(
            "slope", F.signum("n_tokens") * _dot(F.col("posteriors"), excess(reached))
        )
        trials = rated.select("*", every_move).withColumn("rate", tried_rate)
        tried = dict(trials.groupBy("choice").agg(totals).collect())
        _, best = min((loss(outcome), choice) for choice, outcome in tried.items())
        settled = all(
            abs(plain - now) <= least_move
            for plain, now in zip(tried[0], reached, strict=True)
        )
        rated, reached = (
            rated.withColumns(
                {"rate": moved(*MOVES[best]), "last_rate": F.col("rate")}
            ),
            tried[best],
        )
        if settled:
            break
        if step % _STEPS_PER_STAGE == 0:
            state = state.replaced_by(rated.drop("slope"))
            rated = state.rows
    return rated.drop("slope", "last_rate"), reached


def _totals(rate: str, n_domains: int) -> Column:
    """The expected tokens of each domain, if documents are drawn at the rate that a SQL expression gives."""
    sums = ", ".join(
        f"sum({rate} * n_tokens * posteriors[{at}])" for at in range(n_domains)
    )
    return F.expr(f"array({sums})").cast("array<double>")


def _classify_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """(doc, version, doc_id, n_tokens, posteriors). Words are summed in the task that reads their text."""
    tokens = docs.select(*doc_key_columns(), "doc_id", _split_words().alias("words"))
    tokens = tokens.select(
        *DOC_KEY, "doc_id", F.posexplode_outer("words").alias("at", "word")
    )
    tokens = tokens.select("*", _bucket()).join(
        F.broadcast(classifier.words), "bucket", "left"
    )
    places = range(len(classifier.domains))
    means = F.array(
        *(F.nvl(F.avg(F.col("log_likelihoods")[at]), F.lit(0.0)) for at in places)
    ).cast("array<double>")
    n_tokens = F.nvl(F.max("at") + 1, F.lit(0)).cast("long")
    evidence = tokens.groupBy(*DOC_KEY, "doc_id").agg(
        n_tokens.alias("n_tokens"), means.alias("scores")
    )

    # The words of a text are far from independent: n of them count as sqrt(n), which keeps posteriors soft.
    priors = F.lit(classifier.log_priors).cast("array<double>")
    scores = F.zip_with(
        "scores", priors, lambda mean, prior: prior + mean * F.sqrt("n_tokens")
    )
    return evidence.withColumn("posteriors", _softmax(scores)).drop("scores")


def _softmax(scores: Column) -> Column:
    def shares(odds: Column) -> Column:
        total = F.aggregate(odds, F.lit(0.0), lambda so_far, one: so_far + one)
        return once(total, lambda whole: F.transform(odds, lambda one: one / whole))

    return once(
        once(
            F.array_max(scores),
            lambda best: F.transform(scores, lambda one: F.exp(one - best)),
        ),
        shares,
    )


def _dot(values: Column, constants: Sequence[float]) -> Column:
    products = F.zip_with(
        values, F.lit(list(constants)), lambda value, constant: value * constant
    )
    return F.aggregate(products, F.lit(0.0), lambda so_far, product: so_far + product)


def _split_words() -> Column:
    return F.array_remove(F.split("text", r"[^\p{L}\p{N}]+"), "")


def _bucket() -> Column:
    return F.when(
        F.col("word").isNotNull(), F.pmod(F.hash(F.lower("word")), F.lit(WORD_BUCKETS))
    ).alias("bucket")
