"""Topic coherence, based on the co-occurrence of a topic's top words in the papers (Bouma, 2009; Lau et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import zero_if_negligible
from linkloom.functions.text import words
from linkloom.operators.joins import prefilter_by_keys, skew_join
from linkloom.operators.ranking import order_by_score_desc, top_per_group
from linkloom.operators.summaries import union_by_name
from linkloom.operators.vectors.pairs import join_shared_terms
from linkloom.scratch import Staged, stage

BLOCK_PAPERS = 1024


def compute_topic_coherence(
    vectors: DataFrame, vocabulary: DataFrame, papers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return (period, topic_id, n_words, coherence): the mean normalised PMI (NPMI) of each topic's word pairs.

    A topic's words are the distinct lower-cased labels of its `top_n` terms by weight. A pair scores from -1 (never
    co-occur) to 1 (always co-occur). Coherence is null for a topic with fewer than two words.
    """
    labels = vocabulary.groupBy("id").agg(F.lower(F.min("term"))).toDF("term", "word")
    top_terms = top_per_group(
        vectors, ["item"], order_by_score_desc("weight", "term"), top_n
    )
    topics = (
        skew_join(top_terms, labels, "term", "left")
        .groupBy("item")
        .agg(F.collect_set("word").alias("words"))
    )
    topics = stage(topics.withColumn("topic_no", F.monotonically_increasing_id()))

    scores = _score_word_pairs(
        topics.select("topic_no", F.explode("words").alias("word")), papers
    )
    score_totals = scores.groupBy("topic_no").agg(
        F.sum("score").alias("total"), F.count("score").alias("n_scored")
    )
    topics = topics.withColumn("n_words", F.size("words")).join(
        score_totals, "topic_no", "left"
    )
    n_pairs = F.col("n_words") / 2 * (F.col("n_words") - 1)
    n_unscored = n_pairs - F.col("n_scored")
    coherence = zero_if_negligible(
        F.try_divide(F.col("total") - n_unscored, n_pairs), 1e-9
    ).alias("coherence")
    return topics.fillna(0, ["total", "n_scored"]).select(
        "item.period", "item.topic_id", "n_words", coherence
    )


def _score_word_pairs(topic_words: DataFrame, papers: DataFrame) -> DataFrame:
    """Return (topic_no, score) for each topic's word pairs. A pair that never co-occurs is omitted or has a null score."""
    papers = papers.filter(F.col("paper_id").isNotNull())
    n_papers = float(papers.select("paper_id").distinct().count())
    word_ids = stage(
        topic_words.select("word")
        .distinct()
        .withColumn("word_no", F.monotonically_increasing_id())
    )
    word = F.explode(
        F.array_distinct(words(F.concat_ws(" ", "title", "abstract")))
    ).alias("word")
    postings = prefilter_by_keys(papers.select(word, "paper_id"), word_ids, "word")
    postings = stage(
        skew_join(postings, word_ids, "word").select("word_no", "paper_id").distinct()
    )
    doc_freqs = word_ids.join(
        postings.groupBy("word_no").agg(F.count("*").alias("n")), "word_no"
    )

    pairs = _build_word_pairs(skew_join(topic_words, doc_freqs, "word"))
    cooccurrences = _count_cooccurrences(pairs.drop("topic_no").distinct(), postings)
    n_both = F.col("both")
    npmi = F.ln(n_papers * n_both / F.col("n_a") / F.col("n_b")) / F.ln(
        n_papers / n_both
    )
    score = F.when(n_both == n_papers, 1.0).when(n_both > 0, npmi).alias("score")
    return skew_join(
        pairs.select("topic_no", "a", "b"), cooccurrences, ["a", "b"]
    ).select("topic_no", score)


def _build_word_pairs(leaders: DataFrame) -> DataFrame:
    """Return (topic_no, a, b, n_a, n_b): each topic's pairs of word ids, rarer first, with their document frequencies."""
    topics = stage(
        leaders.groupBy("topic_no").agg(
            F.collect_list(F.struct("n", "word_no")).alias("words")
        )
    )
    pairs = (
        topics.withColumn("x", F.explode("words"))
        .withColumn("y", F.explode("words"))
        .filter("x < y")
    )
    return pairs.selectExpr(
        "topic_no", "x.word_no AS a", "y.word_no AS b", "x.n AS n_a", "y.n AS n_b"
    )


def _count_cooccurrences(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Add `both`, the number of papers containing both words, to pairs (a, b, n_a, n_b). Zero counts may be omitted.

    Paper ids are shuffled as posting lists, and only the rarer word's lists are replicated per pair. A pair's papers
    are hashed into blocks so that each list of the more frequent word has at most about `BLOCK_PAPERS` entries. The
    block count is a power of 8, so each word's postings are partitioned in only a few different ways.
    """
    n_blocks = (
        F.pow(8, F.ceil(F.log(8.0, F.ceil(F.col("n_b") / BLOCK_PAPERS))))
        .cast("bigint")
        .alias("n_blocks")
    )
    staged = Staged(pairs, ways=F.collect_set(n_blocks))
    block_counts = staged.rows.select(
        F.explode(F.array("a", "b")).alias("word_no"), n_blocks
    ).distinct()
    block = F.pmod(F.xxhash64("paper_id"), "n_blocks")
    posting_lists = (
        skew_join(postings, block_counts, "word_no")
        .groupBy("n_blocks", "word_no", block)
        .agg(F.collect_list("paper_id"))
    )
    posting_lists = stage(posting_lists.toDF("n_blocks", "item", "term", "weight"))

    def count_in_blocks(n: int) -> DataFrame:
        blocks = posting_lists.filter(F.col("n_blocks") == n)
        shared_blocks = join_shared_terms(
            staged.rows.filter(n_blocks == n), blocks, shorter_first=True
        )
        n_both = F.size(F.array_intersect("weight_b", "weight_a"))
        if n == 1:
            return shared_blocks.select(*pairs.columns, n_both.alias("both"))
        return (
            shared_blocks.groupBy(*pairs.columns)
            .agg(F.sum(n_both).alias("both"))
            .filter(F.col("both") > 0)
        )

    return union_by_name(count_in_blocks(n) for n in staged.measured["ways"] or [1])
