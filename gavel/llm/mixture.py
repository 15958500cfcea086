"""Mixing sources to target weights by Poisson replication.

A source whose target share of the mixture is twice its share of the corpus
should be seen twice on average.  Each document is repeated as often as a
Poisson distribution with that mean says; the draw comes from a hash of the
document, so a lost and repeated task draws the same.  The copies are then
shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.columns import let
from gavel.plans.common import materialize

EVENNESS = 0.7  # power of the natural shares; 1 keeps them, 0 makes all sources equal
SEED = 42
# Sources whose rates are sent to every task; more are joined by shuffling.
MOST_SENT = 500_000


def tempered(sizes: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """Weights that lift small sources: each source's bytes to the power ``evenness``."""
    return sizes.select("source", F.pow(F.col("n_bytes"), F.lit(evenness)).alias("weight"))


def source_rates(docs: DataFrame, weights: DataFrame | None, size: float) -> DataFrame:
    """(source, rate): how often each source's documents are to be seen on average."""
    bytes_of = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    sizes = materialize(docs.groupBy("source").agg(bytes_of.alias("n_bytes")))
    weights = tempered(sizes) if weights is None else weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    known = (sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
             .select("s.source", "n_bytes", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")))
    total = known.agg(F.sum("n_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight")).first()
    share = F.col("weight") / F.lit(float(total["all_weight"] or 1.0))
    wanted = share * F.lit(float(total["all_bytes"] or 0) * size)
    return materialize(known.select("source", F.when(F.col("n_bytes") > 0, wanted / F.col("n_bytes"))
                                    .otherwise(F.when(F.col("weight") > 0, size).otherwise(0.0)).alias("rate")))


def poisson(uniform: Column, mean: Column) -> Column:
    """The smallest count whose cumulative Poisson probability reaches ``uniform``.

    Probabilities are carried as logarithms, so large means don't underflow.
    """
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))

    def step(at: Column, k: Column, drawn: Column) -> Column:
        log_p = at["log_p"] + F.log(mean / k)
        return F.when(at["below"] < drawn, F.struct(
            log_p.alias("log_p"), (at["below"] + F.exp(log_p)).alias("below"), k.alias("n"))).otherwise(at)
    count = let(uniform, lambda drawn: F.aggregate(
        F.sequence(F.lit(1), most), start, lambda at, k: step(at, k, drawn), lambda at: at["n"]))
    return F.when(mean > 0, count).otherwise(0)


def mixed(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """The mixture: every document repeated by its Poisson count, in random order, with its columns unchanged.

    ``weights`` gives (source, weight) in any unit, by bytes of text; a source
    that it leaves out, or with weight 0, is left out of the mixture.  Without it,
    small sources are lifted (``tempered``).  ``size`` is the mixture's length in
    multiples of the corpus.  Documents with a null source form a source of
    their own.  Sources without any text are seen ``size`` times.  Equal rows are repeated equally often.
    """
    rates = source_rates(docs, weights, size)
    names = ["rate", "copy", "order"]
    while set(names) & set(docs.columns):
        names = [n + "_" for n in names]
    rate, copy, order = names
    rates = rates.select(F.col("source").alias(f"{rate}of"), F.col("rate").alias(rate))
    if rates.count() <= MOST_SENT:
        rates = F.broadcast(rates)
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.call_function("shiftrightunsigned", drawn, F.lit(11)) + 0.5) / float(1 << 53)
    return (docs.join(rates, F.col("source").eqNullSafe(F.col(f"{rate}of")))
            .withColumn(copy, poisson(uniform, F.col(rate))).where(F.col(copy) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
            .withColumn(order, F.xxhash64(F.lit(seed + 1), "doc_id", copy, drawn))
            .repartition(order).sortWithinPartitions(order).select(*docs.columns))
