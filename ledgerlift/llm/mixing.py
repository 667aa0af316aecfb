"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has served up to and
including it, divided by the source's target.  Serving documents in order of
finish time keeps all sources in proportion at every moment, and at time 1
each has served its target, which uses up the total budget.  A source whose
target exceeds its size starts over, at most ``most_repeats`` times in all.

A document too long for what is left of its source's target would end the
source early.  Sources that this leaves short go on with documents that fit,
until none does or the target is all but reached.

Only ids, sources and sizes are shuffled to find the times.  Running totals go
by slots of the shuffled order, so a source with a third of all documents is
spread over as many tasks as there are slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlift.session import run_folder
from ledgerlift.sinks.files import write_and_read

WORDS = r"[^\x20\x09-\x0D]+"
# Slots of the shuffled order are the leading bits of a 64-bit hash.
SLOT_BITS = 12
# Share of its target by which a source may be short before it looks for documents that fit.
SHORT = 0.01


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of the sum of all sizes by weight.

    ``sources`` has a row per source with ``source_size`` and ``weight``.  No
    target exceeds ``most_repeats`` times the source's size; what a source can't
    take is shared again among the others by weight.
    """
    most = F.col("source_size") * F.lit(most_repeats)
    # With the sources that fill up first in front, the level of words for each unit of weight, if
    # all before a source are full and no other is, is greatest exactly where that is the case.
    filling = Window.orderBy(most / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0))
    levels = sources.withColumn("_level", left / F.sum("weight").over(onwards))
    level = F.max("_level").over(whole)
    return levels.withColumn("target", F.least(most.cast("double"), level * F.col("weight"))).drop("_level")


def _served(rows: DataFrame, size: str) -> DataFrame:
    """Add ``served``: the sum of ``size`` over its source up to and including each row.

    Rows with fewer copies come first, then those earlier in the shuffled order.
    """
    rows = rows.withColumn("slot", F.col("copies") * (1 << SLOT_BITS) + F.shiftright("shuffled", 64 - SLOT_BITS))
    slots = rows.groupBy("source_no", "slot").agg(F.sum(size).alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("source_no", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_no", "slot").orderBy("shuffled", "row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(slots, ["source_no", "slot"]).withColumn("served", F.col("before") + F.sum(size).over(within)).drop("slot", "before")


def _rooms(rows: DataFrame) -> DataFrame:
    """For each source that is well short of its target, ``room``: by how many words.

    One row a source at most, so it is sent to every task rather than sort a large source into one.
    """
    room = F.max("target") - F.sum(F.col("size") * F.col("copies"))
    rooms = rows.groupBy("source_no").agg(room.alias("room"), F.max("target").alias("_of"))
    return F.broadcast(rooms.filter(F.col("room") > SHORT * F.col("_of")).drop("_of"))


def _once_more(rows: DataFrame, more: Column, served: Column) -> DataFrame:
    """Take rows for which ``more`` holds once more, when their source has ``served`` so many words of its target."""
    time = served / F.col("target")
    return rows.select(
        *[c for c in rows.columns if c not in ("copies", "finish", "last_finish", "room", "served", "asked", "nearest")],
        F.when(more & (F.col("copies") == 0), time).otherwise(F.col("finish")).alias("finish"),
        F.when(more, time).otherwise(F.col("last_finish")).alias("last_finish"),
        F.when(more, F.col("copies") + 1).otherwise(F.col("copies")).alias("copies"),
    )


def _filled(short: DataFrame, most_repeats: int, folder: str) -> DataFrame:
    """Serve sources that are short of their targets with documents that fit, then with one that lands nearer."""
    more = (F.col("size") > 0) & (F.col("copies") < most_repeats)
    # A source that has enough has no room (NULL), so nothing fits.
    fits = more & (F.col("size") <= F.col("room"))
    step = 0
    while True:
        # The first document that fits is always taken, so this comes to an end.
        short = write_and_read(short.join(_rooms(short), "source_no", "left"), f"{folder}/{step}")
        if short.filter(fits).isEmpty():
            break
        asked = _served(short.withColumn("asked", F.when(fits, F.col("size")).otherwise(0)), "asked")
        short = _once_more(asked, fits & (F.col("served") <= F.col("room")), F.col("target") - F.col("room") + F.col("served"))
        step += 1
    nearer = more & (F.col("size") < 2 * F.col("room"))
    nearest = F.min(F.struct("copies", F.abs(F.col("size") - F.col("room")), "shuffled", "row"))
    last = short.filter(nearer).groupBy("source_no").agg(nearest["row"].alias("nearest"))
    short = short.join(last, "source_no", "left")
    return _once_more(short, F.col("row").eqNullSafe(F.col("nearest")), F.col("target") - F.col("room") + F.col("size"))


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Decide how often a mix of all sources takes each document.

    Sources, in order of code points with NULL last, get ``weights`` in turn,
    repeating.  The budget is the number of words of all documents.  Returns a
    row for each row of ``documents``: the id, ``size`` in words, ``source_size``,
    ``target`` of its source, ``taken`` (words taken, repeats counted),
    ``copies``, and ``finish`` and ``last_finish`` (virtual finish times of the
    first and the last copy).

    A source's taken words are within a hundredth of its target, unless no
    document of it that may still be taken brings them nearer once those that
    fit are used up.  Then documents are repeated only after all others that fit.
    A NULL source is a source; documents without words are never taken; rows
    that repeat an id count separately.  The same rows and seed give the same
    mix.  Other columns are ignored, and an empty table gives an empty result.
    """
    folder = run_folder(documents.sparkSession, "mix")
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    ).withColumn("shuffled", F.xxhash64("id", F.lit(seed)))
    rows = write_and_read(rows, f"{folder}/sizes")

    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))) + 1)
    sources = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", position - 1)
        .withColumn("weight", weight)
    )
    sources = targets(sources, most_repeats).withColumnRenamed("source", "_source")

    # Rows are told apart by id and size; those that share both are alike, whichever comes first.
    row = F.struct("id", "size", F.monotonically_increasing_id().alias("no"))
    queued = rows.withColumn("row", row).join(sources, F.col("source").eqNullSafe(F.col("_source")))
    queued = _served(queued.withColumn("copies", F.lit(0).cast("long")), "size")
    turns = F.floor((F.col("target") - F.col("served")) / F.col("source_size")) + 1
    copies = F.when((F.col("size") > 0) & (F.col("served") <= F.col("target")), F.least(turns, F.lit(most_repeats))).otherwise(0)
    finish = F.when(F.col("target") > 0, F.col("served") / F.col("target"))
    later = F.greatest(F.col("copies") - 1, F.lit(0)) * F.col("source_size") / F.col("target")
    planned = (
        queued.withColumn("copies", copies.cast("long"))
        .withColumn("finish", finish)
        .withColumn("last_finish", F.when(F.col("target") > 0, F.col("finish") + later))
        .select("id", "row", "source_no", "shuffled", "size", "source_size", "target", "finish", "last_finish", "copies")
    )
    planned = write_and_read(planned, f"{folder}/planned")
    is_short = _rooms(planned).select("source_no")
    short = _filled(planned.join(is_short, "source_no", "left_semi"), most_repeats, f"{folder}/filled")
    return planned.join(is_short, "source_no", "left_anti").unionByName(short).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "finish",
        "last_finish",
    )


def mixed(documents: DataFrame, mix_of: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a mix in the order it serves them, each as often as it is taken.

    ``mix_of`` comes from ``mix``.  Rows are sorted over all partitions by virtual
    finish time; columns are those of ``documents``.  Rows that repeat an id are
    all taken as often as the one taken most.
    """
    # Packed, so that no column of theirs can be taken for one of the plan's.
    packed = documents.select(F.col(id_column).alias("id"), F.struct(*documents.columns).alias("document"))
    plan = (
        mix_of.filter("copies > 0")
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.max("copies").alias("_copies"), F.min("finish").alias("_finish"), F.max("last_finish").alias("_last"))
    )
    served = packed.join(plan, F.col("id").eqNullSafe(F.col("_id"))).withColumn(
        "_turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    )
    between = (F.col("_last") - F.col("_finish")) / F.greatest(F.col("_copies") - 1, F.lit(1))
    served = served.withColumn("_at", F.col("_finish") + F.col("_turn") * between)
    return served.repartitionByRange("_at", "_id").sortWithinPartitions("_at", "_id").select("document.*")
