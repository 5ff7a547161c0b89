"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight.  Within a source
longer documents are favoured: how often a document is expected in the mix
grows by the same step with every doubling of its words, up to a largest
number of copies.  The whole part of that number is certain, the fraction is
the document's own probability of one more copy.  Which documents get that copy is decided by
Pareto order sampling: documents are ranked by the odds of a uniform random
number over the odds of their inclusion probability, and the lowest ranks
are taken until the source's target is met.

The cut in each ranking is found from word totals per slice of the ranking,
so a source of any size is summed up where its rows lie and only the slice
that holds the cut is looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.frames import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Column that carries a source's plan next to a document's own columns.
PLAN = "plan_of_source"
#: Slices per refinement of a ranking; two refinements leave one row in 16.8 million per source in the last slice.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """(source, source_size, target) for rows (source, source_size), one per source.

    Sources ordered by code point, NULL last, take ``weights`` in turn.  The
    targets divide ``share`` of all words by weight; a target beyond
    ``max_copies`` times its source stops there and the rest is divided
    again among the others.  Ordered by size over weight, the capped sources
    come first, so running sums in that order give every target at once.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share
        - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_copies
    ) / F.sum("weight").over(after)
    capped = F.col("source_size") * max_copies <= F.col("weight") * F.col("level")
    # The first source below its cap sets the level that all later ones share.
    first_open = F.min(F.when(~F.col("capped"), F.struct("rank", "level"))).over(everything)["level"]
    return (
        weighed.withColumn("level", level)
        .withColumn("capped", capped)
        .withColumn("rank", F.row_number().over(by_cap))
        .withColumn("shared", first_open)
        .select(
            "source", "source_size",
            F.least(
                F.col("source_size") * F.lit(float(max_copies)),
                F.coalesce(F.col("weight") * F.col("shared"), F.col("source_size") * F.lit(float(max_copies))),
            ).alias("target"),
        )
    )


def _step(size: Column) -> Column:
    """Binary digits of a document's words plus one: what its expected copies are proportional to."""
    return F.length(F.bin(size + 1))


def _classes(sized: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """What documents of each source and step are due: (source, step, source_size, target, whole, chance, wanted).

    A source has few steps.  Ordered from the largest, those that reach
    ``max_copies`` come first, so running sums give the common factor that
    fills the target.  ``wanted`` counts the source's words beyond the whole
    copies.
    """
    words = stored(sized.groupBy("source", _step(F.col("size")).alias("step")).agg(F.sum("size").alias("words")))
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_copies)
    of = targets.withColumnRenamed("source", "of_source")
    of_source = Window.partitionBy("source")
    falling = of_source.orderBy(F.desc("step"))
    before = F.coalesce(F.sum("words").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("step")).over(falling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factors = words.join(of, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "factor", F.try_divide(F.col("target") - before * max_copies, rest)
    )
    open_steps = F.when(F.col("factor") * F.col("step") <= max_copies, F.struct("step", "factor"))
    due = F.least(F.lit(float(max_copies)), F.col("step") * F.max(open_steps).over(of_source)["factor"])
    due = F.when(F.col("source_size") > 0, due).otherwise(0.0)  # least() leaves out a missing factor: all steps are full
    return factors.withColumn("due", due).withColumn("chance", F.col("due") - F.floor("due")).select(
        "source", "step", "source_size", "target", F.floor("due").alias("whole"), "chance",
        F.sum(F.col("chance") * F.col("words")).over(of_source).alias("wanted"),
    )


def _place(id_column: Column, chance: Column, seed: int) -> Column:
    """Pareto rank of a document squeezed into 0..1: its random odds over its inclusion odds."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 12) + 0.5) / F.lit(float(1 << 52))
    odds = uniform / (1 - uniform) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def _cut_slices(ranked: DataFrame, slices: int) -> DataFrame:
    """Per source, the slice of its ranking in which the running total of words reaches ``wanted``.

    Returns (source, wanted, cut) with ``wanted`` reduced by the words of the slices before.
    """
    totals = ranked.groupBy("source", "wanted", F.floor(F.col("place") * slices).alias("cut")).agg(
        F.sum("size").alias("words")
    )
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("cut"))
    return (
        totals.withColumn("upto", upto)
        .where("upto >= wanted")
        .groupBy("source")
        .agg(F.min(F.struct("cut", (F.col("wanted") - F.col("upto") + F.col("words")).alias("left"))).alias("at"))
        .select("source", F.col("at.left").alias("wanted"), F.col("at.cut").alias("cut"))
    )


def _in_slice(ranked: DataFrame, cuts: DataFrame, slices: int) -> DataFrame:
    """Rows of the slice that holds the cut, with the words still wanted from it."""
    c = cuts.select(F.col("source").alias("cut_source"), F.col("wanted").alias("left"), "cut")
    return ranked.join(
        c, F.col("source").eqNullSafe(F.col("cut_source")) & (F.floor(F.col("place") * slices) == F.col("cut"))
    ).select("source", "size", "place", F.col("left").alias("wanted"), "cut")


def sampling_plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_copies: float,
                  seed: int) -> DataFrame:
    """What each source's documents get, one row per source and step.

    ``sized`` has (doc_id, source, size).  Returns the columns of
    :func:`_classes` with (below, upto, swap): a document gets ``whole``
    copies and one more if its place in the ranking is under ``below`` or at
    most ``upto``; for the document ``swap`` it is the other way round.
    """
    targets = stored(_classes(sized, weights, share, max_copies))
    t = targets.where("chance > 0").select(F.col("source").alias("of_source"), F.col("step").alias("of_step"), "chance", "wanted")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (_step(F.col("size")) == F.col("of_step"))
    ranked = sized.join(small_side(t), same).select(
        "source", "size", "wanted", _place(F.col("doc_id"), F.col("chance"), seed).alias("place")
    )
    fine = SLICES * SLICES
    first = stored(_in_slice(ranked, _cut_slices(ranked, SLICES), SLICES)).drop("cut")
    last = _in_slice(first, _cut_slices(first, fine), fine)
    # Nearest end: a document belongs to the mix if its middle word is still wanted.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    ends = (
        last.withColumn("middle", running - F.col("size") / 2)
        .groupBy(F.col("source").alias("end_source"))
        .agg(
            (F.min("cut") / fine).alias("below"),
            F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("place"))).alias("upto"),
        )
    )
    plan = stored(targets.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        *targets.columns,
        F.coalesce("below", F.lit(0.0)).alias("below"), F.coalesce("upto", F.lit(0.0)).alias("upto"),
    ))
    return stored(_settle_rest(sized, plan, seed))


def _settle_rest(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Add ``swap``, the one document per source whose extra copy is added or dropped to come nearest the target.

    The ranking ends inside a document, which may be a long one; what is then
    missing or too much is made up by the document of about that size.
    """
    rows = _with_plan(sized, plan.withColumn("swap", F.lit(None).cast(sized.schema["doc_id"].dataType)), seed,
                      F.col("size"), "doc_id", "source").where(F.col(f"{PLAN}.chance") > 0)
    rows = rows.select("source", "doc_id", "size", (F.col("copies") > F.col(f"{PLAN}.whole")).alias("extra"),
                       F.col(f"{PLAN}.wanted").alias("wanted"))
    rest = stored(rows.groupBy(F.col("source").alias("rest_source")).agg(
        (F.first("wanted") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("rest")
    ))
    gap = F.abs(F.abs("rest") - F.col("size"))
    swaps = (
        rows.join(small_side(rest), F.col("source").eqNullSafe(F.col("rest_source")))
        .where((F.col("extra") == (F.col("rest") < 0)) & (gap < F.abs("rest")))
        .groupBy("rest_source").agg(F.min(F.struct(gap.alias("gap"), "doc_id"))["doc_id"].alias("swap"))
    )
    return plan.join(swaps, F.col("source").eqNullSafe(F.col("rest_source")), "left").drop("rest_source")


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(doc_id, source, size) of every document, size in words; stored, since several passes read it."""
    return stored(docs.select(
        docs[id_column].alias("doc_id"), docs[source_column].cast("string").alias("source"),
        _words(docs[text_column]).alias("size"),
    ))


def _with_plan(docs: DataFrame, plan: DataFrame, seed: int, size: Column, id_column: str, source_column: str) -> DataFrame:
    """``docs`` with ``copies`` and the ``plan`` of its source; the join moves no documents if sources are few."""
    plans = plan.select(F.struct("*").alias(PLAN))
    same = docs[source_column].cast("string").eqNullSafe(F.col(f"{PLAN}.source")) & (_step(size) == F.col(f"{PLAN}.step"))
    joined = docs.join(small_side(plans), same)
    place = _place(docs[id_column], F.col(f"{PLAN}.chance"), seed)
    ranked = F.coalesce((place < F.col(f"{PLAN}.below")) | (place <= F.col(f"{PLAN}.upto")), F.lit(False))
    swapped = (docs[id_column] == F.col(f"{PLAN}.swap")) & (F.col(f"{PLAN}.chance") > 0)
    extra = ranked != F.coalesce(swapped, F.lit(False))
    return joined.select(
        *(docs[c] for c in docs.columns if c != "copies"), PLAN, (F.col(f"{PLAN}.whole") + extra.cast("long")).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_copies: int = 2, seed: int = 7, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Copies of each document: (doc_id, source, size, source_size, target, copies).

    ``size`` is the document's number of words; it enters the mix ``copies``
    times.  The same documents and seed give the same mix.  A source's words
    in the mix differ from its target by less than a document.  NULL is a
    source of its own; documents without words count nothing towards a
    target; rows of a source that share an id and a size get the same number of
    copies.
    """
    sized = _sized(docs, id_column, text_column, source_column)
    plan = sampling_plan(sized, weights, share, max_copies, seed)
    return _with_plan(sized, plan, seed, F.col("size"), "doc_id", "source").select(
        "doc_id", "source", "size", f"{PLAN}.source_size", f"{PLAN}.target", "copies"
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                    max_copies: int = 2, seed: int = 7, id_column: str = "doc_id",
                    text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents of the mix with all their columns and ``copies``, how often each is taken.

    Decides like :func:`mix_sources`.  A column ``copies`` of the input is replaced.
    """
    plan = sampling_plan(_sized(docs, id_column, text_column, source_column), weights, share, max_copies, seed)
    mixed = _with_plan(docs, plan, seed, _words(docs[text_column]), id_column, source_column)
    return mixed.where("copies > 0").drop(PLAN)
