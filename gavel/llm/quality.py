"""Quality rules: does a document read like the trusted ones?

Word runs and runs of signs are hashed, singly and in pairs, into a fixed
number of buckets.  Two multinomials over the buckets, one of trusted documents
and one of the whole corpus, give each n-gram a log-likelihood ratio; a
document's score is the mean over its n-grams.  Documents whose score lies
under a fixed threshold are rejected, as are very short and very repetitive
ones.  Everything is built from DataFrame functions: texts are never shuffled,
and the corpus counts are summed in each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.columns import let
from gavel.plans.common import materialize

BUCKETS = 16_384
THRESHOLD = -0.2  # mean log ratio that a kept document reaches
TRUSTED = 500_000  # trusted documents that the target is learned from, at most
SMOOTHING = 1.0  # added to every bucket's count
MIN_WORDS = 10
WINDOW = 5  # words of a repeated passage
MAX_REPEATED = 20  # percent of the words that may lie in repeated passages

SYMBOLS = r"[#*$%&|<>]"
#: Runs of letters and digits, and runs of signs.
TOKENS = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least twice in the array."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (
            (i > 0) & (x["h"] == F.get(s, i - 1)["h"]))))
        return let(F.array_sort(F.transform(twice, lambda x: x["i"])), covered)

    def of_hashes(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0)))
        runs = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, window)]))
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeats(r)).otherwise(0))
    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Bucket numbers of the text's single tokens and pairs of neighbours (lower-cased).

    All pairs of a token with itself share one bucket, so that stuttering texts stand out whatever they repeat.
    """
    hashes = F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKENS), F.lit(0)), lambda t: F.xxhash64(t))
    return let(hashes, lambda h: F.concat(
        F.transform(h, lambda x: F.pmod(x, F.lit(buckets)).cast("int")),
        F.transform(F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0))),
                    lambda x, i: F.when(F.get(h, i) == x, 0).otherwise(
                        F.pmod(F.xxhash64(F.get(h, i), x), F.lit(buckets)).cast("int")))))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = TRUSTED) -> DataFrame:
    """One row: for each bucket, the log ratio of its share in trusted documents to its share in all; null without trusted ones.

    ``trusted`` lists doc_ids; at most ``most`` of them, chosen by hash, are used,
    so that the list always fits into memory.  The corpus counts cover all documents.
    """
    chosen = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("trusted", F.lit(1)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("trusted", F.explode(ngram_buckets(F.coalesce("text", F.lit("")), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("target")))
    rows = F.sort_array(F.collect_list(F.struct("bucket", "corpus", "target")))  # one entry for each bucket
    total = counts.agg(rows.alias("rows"), F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    found = F.map_from_entries(F.transform("rows", lambda r: F.struct(r["bucket"], F.log(
        (r["target"] + SMOOTHING) / (F.col("target") + SMOOTHING * buckets)
        / ((r["corpus"] + SMOOTHING) / (F.col("corpus") + SMOOTHING * buckets))))))
    return total.select(F.when(F.col("target") > 0, let(found, lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: F.coalesce(F.element_at(m, b), F.lit(0.0))))).alias("ratios"))


def mean_ratio(text: Column, ratios: Column, buckets: int) -> Column:
    """The mean log ratio over the text's n-grams, 0 without any."""
    return let(ngram_buckets(text, buckets), lambda own: F.aggregate(
        own, F.lit(0.0), lambda total, b: total + F.get(ratios, b)) / F.greatest(F.size(own), F.lit(1)))


def good_enough(quality: Column, threshold: float) -> Column:
    """Whether a score reaches the threshold; without trusted documents there is none, and every text passes."""
    return F.coalesce(quality >= threshold, F.lit(True))


def words_of(text: Column) -> Column:
    """Words between white space."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measures`` of the counts that the fixed rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("measures", F.struct(
        let(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines")))


def scored(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the columns ``measures`` and ``quality``, the mean log ratio of the text's n-grams."""
    ratios = materialize(log_ratios(docs, trusted, buckets)).scalar()  # read once, then a constant of the plan
    quality = mean_ratio(F.coalesce("text", F.lit("")), F.col("ratios"), buckets)
    return measured(docs).withColumn("ratios", ratios).withColumn("quality", quality).drop("ratios")


def fails_rules() -> Column:
    """Whether a measured text is too short or repeats itself too much."""
    words = F.col("measures.words")
    return (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEATED * words["n_words"])


def judged(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """For each of ``docs`` (doc_id, text) the counts, the mean log ratio ``quality`` and the verdict ``kept``.

    A null text has no words; texts under MIN_WORDS words, or with over
    MAX_REPEATED percent of their words in repeated passages, fail whatever
    their score.  Without trusted documents there is no score and only
    these rules decide.  Equal texts get equal verdicts.
    """
    words = F.col("measures.words")
    return scored(docs.select("doc_id", "text"), trusted, buckets).select(
        "doc_id", words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"),
        F.col("measures.n_symbols").alias("n_symbols"), F.col("measures.n_dup_lines").alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"), fails_rules().alias("base_failed"),
        (~fails_rules() & good_enough(F.col("quality"), threshold)).alias("kept"), "quality")


def good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """The documents that ``judged`` keeps, with their columns unchanged."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    ratios = materialize(log_ratios(docs, trusted, buckets)).scalar()
    text = F.coalesce("text", F.lit(""))
    # One expression, so that a filter pushed below the projection computes each part once.
    good = let(words_of(text), lambda w: (F.size(w) >= MIN_WORDS) & (
        100 * repeated_words(w) <= MAX_REPEATED * F.size(w))) & good_enough(mean_ratio(text, F.col("ratios"), buckets), threshold)
    return whole.withColumn("ratios", ratios).where(good).select("row.*")
