"""Mix sources to target sizes by entropy balancing.

Every document gets a rate: how often the mix should take it.  Among all rates that give each source its
target number of words, entropy balancing picks those nearest to 1 in relative entropy, with 2 as the
highest.  They have the form ``min(2, exp(tilt * size / mean size))`` with one tilt for each source, the
solution of a convex problem that Newton's method solves.  Each iteration is a Spark aggregation over
the documents' sizes.  Rates then become whole copies by a threshold for each source, set where the
copies' words come nearest to the target.

All of it is built from DataFrame functions, and sums are exact, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.storage import stage

MAX_COPIES = 2
#: Largest relative distance from a target at which the iterations stop; rounding removes the rest.
TOLERANCE = 1e-4
MAX_ITERATIONS = 40
#: Steps into which the interval of one copy is cut for choosing the rounding threshold.
STEPS = 1 << 14

EXACT = "decimal(38,6)"
#: A tilt at which every document with words has the highest rate.
FULL_TILT = 1e12


def n_words(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``source``, ``source_size`` and ``target``: what each source should give to the mix, in words.

    Sources in order (null last) take the weights in turn and divide ``share`` times all words by them.
    No target exceeds MAX_COPIES times its source; what is over goes to the others, by weight.  The
    windows without partitions run over one row for each source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    room = by_source.select("source", "source_size", weight.alias("weight"),
                            (MAX_COPIES * F.col("source_size")).cast("double").alias("most"))
    # Sources fill up in the order of room per weight; the level is set by the first that doesn't.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = room.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
    return (levels.withColumn("level", first.over(everything)["level"])
            .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def _tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``mean`` size and the ``tilt`` of each source."""
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).cast("double").alias("mean"))
    # A source that is wanted whole at the highest rate needs no search: no finite tilt is its exact solution.
    # The others start at what would be right if all their documents had the mean size.
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    start = F.when(full, FULL_TILT).otherwise(F.coalesce(F.ln(F.col("target") / F.col("source_size")), F.lit(0.0)))
    state = (targets.join(means, targets["source"].eqNullSafe(means["source"])).drop(means["source"])
             .select("source", "source_size", "target", "mean", start.alias("tilt"),
                     F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), full.alias("done"))
             .checkpoint())
    for _ in range(MAX_ITERATIONS):
        c, s = counts.alias("c"), state.alias("s")
        relative = F.col("c.size") / F.col("s.mean")
        rate = F.exp(F.least(F.col("s.tilt") * relative, F.lit(1.0)))
        words = (F.col("c.n") * F.col("c.size")).cast("double")
        sums = (c.join(s, F.col("c.source").eqNullSafe(F.col("s.source")) & ~F.col("s.done"))
                .groupBy(F.col("s.source").alias("of"))
                .agg(F.sum((words * F.least(rate, F.lit(float(MAX_COPIES)))).cast(EXACT)).cast("double").alias("taken"),
                     F.sum(F.when(rate < MAX_COPIES, words * relative * rate).otherwise(0.0).cast(EXACT)).cast("double").alias("slope")))
        off = F.col("taken") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - off / F.nullif("slope", F.lit(0.0))
        # Beyond the known bounds Newton's step gives way to halving, or to doubling where a bound is missing.
        other = (F.when(F.col("new_low").isNull(), 2 * F.col("new_high") - 1)
                 .when(F.col("new_high").isNull(), 2 * F.col("new_low") + 1)
                 .otherwise((F.col("new_low") + F.col("new_high")) / 2))
        fits = (F.col("newton").isNotNull() & (F.col("new_low").isNull() | (F.col("newton") > F.col("new_low")))
                & (F.col("new_high").isNull() | (F.col("newton") < F.col("new_high")))
                & (F.abs(F.col("newton")) <= 2 * F.abs(F.col("tilt")) + 1))
        done = F.col("done") | (F.abs(off) <= TOLERANCE * F.col("target")) | F.col("taken").isNull()
        state = (state.join(sums, state["source"].eqNullSafe(sums["of"]), "left")
                 .select("source", "source_size", "target", "mean", "tilt", low.alias("new_low"), high.alias("new_high"),
                         newton.alias("newton"), done.alias("done"))
                 .select("source", "source_size", "target", "mean",
                         F.when(F.col("done"), F.col("tilt")).when(fits, F.col("newton")).otherwise(other).alias("tilt"),
                         F.col("new_low").alias("low"), F.col("new_high").alias("high"), "done")
                 .checkpoint())
        if state.where("NOT done").isEmpty():
            break
    else:
        raise RuntimeError(f"no source mix found in {MAX_ITERATIONS} iterations")
    return state.select("source", "source_size", "target", "mean", "tilt")


def _step_of_copy(copy: int | Column) -> Column:
    """The threshold from which a document is taken for the ``copy``-th time, in steps.

    Its rate decides, and a number between 0 and 1 drawn from its id, the same in every run.
    """
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(1.0))), F.lit(float(MAX_COPIES)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return F.floor((copy - rate - drawn) * STEPS)


def plan_mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """One row for each source: its target and what ``copies`` needs to decide on its documents."""
    tilts = _tilts(sizes, targets)
    each = (sizes.where("size > 0").join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(MAX_COPIES)))))
    steps = each.groupBy("source", _step_of_copy(F.col("copy")).alias("step")).agg(
        F.sum("size").alias("words"), F.first("target").alias("goal"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    nearest = (steps.withColumn("off", F.abs(upto - F.col("goal")))
               .groupBy("source").agg(F.min(F.struct("off", "step")).alias("best"), F.min("step").alias("lowest"),
                                      F.first("goal").alias("goal")))
    # Taking nothing at all can be nearest, too.
    step = F.when(F.col("goal") < F.col("best.off"), F.col("lowest") - 1).otherwise(F.col("best.step"))
    chosen = nearest.select(F.col("source").alias("of"), step.alias("threshold"))
    return (targets.join(tilts.select(F.col("source").alias("tilt_of"), "mean", "tilt"), F.col("source").eqNullSafe(F.col("tilt_of")), "left")
            .join(chosen, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "mean", "tilt", "threshold"))


def copies() -> Column:
    """How often the mix takes a document, from its ``size`` and its source's row of ``plan_mix``."""
    taken = sum(F.when(_step_of_copy(k) <= F.col("threshold"), 1).otherwise(0) for k in range(1, MAX_COPIES + 1))
    return F.when(F.col("size") > 0, taken).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to MAX_COPIES).

    Input columns of these four names are replaced.  Null sources form a source of their own.  Texts
    without words are never taken; a source without words has target 0.  Repeated rows are decided
    alike.  An empty table gives an empty table.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [f"`{c}`" for c in docs.columns if c not in added]
    sizes = stage(docs.select("doc_id", "source", n_words().alias("size")), "sizes")
    return _decide(docs.select(*kept, n_words().alias("size")), sizes, weights, share).select(*kept, *added)


def _decide(docs: DataFrame, sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    # Of a stored table Spark knows the size, so it sends a small plan to the documents and not these to the plan.
    plan = stage(plan_mix(sizes, weighted_targets(sizes, weights, share).checkpoint()), "mix-plan").withColumnRenamed("source", "plan_source")
    plan = plan.select("plan_source", *(F.col(c).alias(f"plan_{c}") for c in ("source_size", "target", "mean", "tilt", "threshold")))
    joined = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc")).join(plan, F.col("doc.source").eqNullSafe(F.col("plan_source")))
    row = joined.select("doc", F.col("doc.doc_id").alias("doc_id"), F.col("doc.size").alias("size"),
                        *(F.col(f"plan_{c}").alias(c) for c in ("source_size", "target", "mean", "tilt", "threshold")))
    return row.select("doc.*", "source_size", "target", copies().alias("copies"))


def mix_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, with its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stage(docs.select("doc_id", "source", n_words().alias("size")), "sizes")
    mixed = _decide(sizes, sizes, (5, 2, 1), 1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
