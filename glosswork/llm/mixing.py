"""Mix sources to target weights by weighted fair queueing, with DataFrame functions only.

Each source's documents queue in a shuffled but repeatable order, once for each
time they may be used. A document's virtual finish time is the number of words
its source has sent up to its end, divided by the source's weight. Served in
order of finish time, the sources share the output by weight, and one that runs
dry leaves its share to the others. The mix ends when the budget is spent.

The time at which that happens follows from the sources' sizes alone, so the
cut in the global order is a comparison of each document with one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosswork.llm.tokens import WORD
from glosswork.operators.labels import dense_index
from glosswork.session import materialize

BUDGET = 1.5
MAX_PASSES = 2
WEIGHTS = (5, 2, 1)
#: A source's queue is cut into runs of about this many documents, which are summed apart.
RUN_ROWS = 100_000


def n_words(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the weights in turn, by the sources' code points, a null source last."""
    keyed = sources.withColumn("_last", F.col("source").isNull())
    ranked = dense_index(keyed, ["_last", "source"], "_rank")
    turn = (F.col("_rank") % len(weights) + 1).cast("int")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).drop("_last", "_rank")


def finish_time(sources: DataFrame, budget: float, max_passes: int) -> float:
    """The virtual time at which ``budget`` of all words is spent.

    Starts from the weights alone, then gives what full sources leave over to
    the others, until no source is fuller than its limit.
    """
    full = F.col("source_size") * max_passes
    time = 0.0
    while True:
        dry = full <= F.col("weight") * time
        spent, open_weight, total = sources.agg(F.sum(F.when(dry, full).otherwise(0)), F.sum(F.when(dry, 0).otherwise(F.col("weight"))),
                                                F.sum("source_size")).first()
        if not open_weight:
            return time
        later = (budget * total - spent) / open_weight
        if later <= time:
            return time
        time = later


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", budget: float = BUDGET,
        max_passes: int = MAX_PASSES, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Decide how many words the mix takes from each document.

    Returns one row per input row: ``doc_id``, ``row_key`` (a hash of id and
    text), ``size`` in words, ``source_size``, ``target`` (the words the source
    is to give), ``taken`` (the words taken, repeats counted, at most
    ``max_passes`` times the size) and ``finish`` (virtual time at the end of the
    first pass). The last document that a source gives is cut where its target ends.

    A null source is a source of its own. Null, empty and blank texts have size
    0. Repeated rows are queued one after the other. An empty table gives no rows.
    """
    rows = materialize(docs.select(F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("row_key"),
                                   F.col(source).cast("string").alias("source"), n_words(text).alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = materialize(cycled_weights(totals, weights), "sources")
    time = finish_time(sources, budget, max_passes)
    target = F.least(F.col("source_size") * float(max_passes), F.col("weight") * F.lit(time))
    # Runs are ranges of the shuffled order, so a run's offset is the sum of the runs before it.
    order = F.xxhash64(F.lit("mix"), "row_key")
    runs = F.ceil(F.col("rows") / RUN_ROWS)
    placed = (rows.join(sources.withColumn("target", target), rows.source.eqNullSafe(sources.source)).drop(sources.source)
              .withColumn("order", order)
              .withColumn("run", F.floor((F.col("order") / F.lit(2.0 ** 64) + 0.5) * runs)))
    by_run = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source", "run").agg(F.sum("size").alias("n"))
               .select(F.col("source").alias("s"), F.col("run").alias("r"), F.coalesce(F.sum("n").over(by_run), F.lit(0)).alias("offset")))
    queued = placed.join(offsets, placed.source.eqNullSafe(offsets.s) & (placed.run == offsets.r)).drop("s", "r")
    in_run = Window.partitionBy("source", "run").orderBy("order", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("offset") + F.sum("size").over(in_run)
    timed = queued.withColumn("end", end).withColumn("finish", F.col("end") / F.col("weight"))
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - F.col("source_size") * p - F.col("end") + F.col("size")))
                for p in range(max_passes))
    return timed.select("doc_id", "row_key", "size", "source_size", "target", taken.cast("long").alias("taken"), "finish")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Documents stay whole: one that the mix cuts stays if at least half of it is
    taken. Documents without words take no room and stay once.
    """
    chosen = mix(docs, key, text, **settings)
    passes = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    # Equal rows have equal keys; their passes are shared out again below.
    counts = (chosen.select("doc_id", "row_key", passes.alias("p")).groupBy("doc_id", "row_key").agg(F.sum("p").alias("_p"))
              .where("_p > 0").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_row"), "_p"))
    names = docs.columns
    once = docs.withColumn("_own", F.col(key)).withColumn("_key", F.xxhash64(key, text)).dropDuplicates(["_own", "_key"])
    same = (F.col("_key") == F.col("_row")) & F.col("_own").eqNullSafe(F.col("_id"))
    return once.join(counts, same).withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_p")))).select(*names)
