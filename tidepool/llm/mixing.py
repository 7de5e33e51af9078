"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a fixed random order and may be drawn several
times over.  A draw's virtual finish time is the words its source has given so
far divided by the source's target.  Draws are taken in order of finish time
over all sources until the total budget is reached, so every source stands near
its target at every moment.  The one document with which a source would exceed
its target is passed over in that turn, and the source goes on with the next.

Everything is DataFrame work.  A source's running total is summed per key range
first and then inside each range, so a source that holds most rows is spread
over as many groups as its size asks for.  Only one time slot, the one in which
the budget runs out, is ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import null_safe, settle, word_count
from tidepool.sources.tables import read_table

# Rows that one running total covers on average.
GROUP_ROWS = 5000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Target words per source: (source, source_size, docs, target).

    ``weights`` go to the sources in code-point order, NULL last, and start
    again when used up.  The targets share the sum of all sizes by weight; none
    exceeds ``repeats`` times its source's size, and what a capped source
    leaves is shared again by weight.  A source without words gets 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    t = totals.withColumn("_w", share).withColumn("_cap", F.lit(float(repeats)) * F.col("source_size"))
    # In order of cap over weight the capped sources come first; the level at
    # the first source that stays below its cap is the final one.
    earlier = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    level = left / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(earlier), F.lit(0.0)))
    t = t.withColumn("_level", level)
    final = F.max(F.when(F.col("_cap") / F.col("_w") > F.col("_level"), F.col("_level"))).over(every)
    return t.select("source", "source_size", "docs",
                    F.least(F.col("_cap"), F.coalesce(final * F.col("_w"), F.col("_cap"))).alias("target"))


def draw_key(seed: int = 0) -> Column:
    """Random number that orders the documents of a source, also if they have no doc_id or share one."""
    return F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))


def draw_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """How often each source's documents are drawn: one row per source.

    A document is drawn ``copies`` times, and ``more`` times beyond that if its
    key is at most ``until``; the one with the key ``passed`` is drawn
    ``passed_copies`` times.  The sources' source_size and target are there too.
    ``sizes`` has source, size and ``_key``; rows with equal keys are treated alike.
    """
    targets = settle(source_targets(sizes, weights, repeats), "mix_targets")
    rows = null_safe(sizes.where("size > 0"), targets, ["source"])
    groups = F.ceil(F.col("docs") / GROUP_ROWS)
    rows = rows.withColumn("_group", F.floor((F.col("_key").cast("double") / 2.0 ** 64 + 0.5) * groups))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "_group").agg(F.sum("size").alias("_sum")).select(
        "source", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = F.sum("size").over(Window.partitionBy("source", "_group").orderBy("_key"))
    queue = settle(null_safe(rows.withColumn("_inside", inside), starts, ["source", "_group"]).select(
        "source", "_key", "size", "source_size", "target", (F.col("_start") + F.col("_inside")).alias("_given")),
        "mix_queue")

    # The draw with which each source would exceed its target.  It could be a large document that holds the source up.
    room = F.col("target") * (1 + 1e-9)  # targets are rounded
    full_turns = F.floor(room / F.col("source_size"))
    beyond = F.col("_given") > room - full_turns * F.col("source_size")
    passed = settle(queue.groupBy("source").agg(
        F.max(full_turns).alias("_pass_turn"), F.min(F.when(beyond, F.col("_key"))).alias("_pass_key"),
        (F.min(F.when(beyond, F.col("_given"))) - F.coalesce(F.max(F.when(~beyond, F.col("_given"))), F.lit(0)))
        .alias("_pass_size")), "mix_passed")
    queue = null_safe(queue, passed, ["source"])

    def finish(turn: Column) -> Column:
        """Finish time of a document's draw in a turn; NULL for the draw that is passed over."""
        same = turn == F.col("_pass_turn")
        later = (turn > F.col("_pass_turn")) | (same & (F.col("_key") > F.col("_pass_key")))
        given = turn * F.col("source_size") + F.col("_given") - F.when(later, F.col("_pass_size")).otherwise(0)
        return F.when(~(same & (F.col("_key") == F.col("_pass_key"))), given / F.col("target"))

    # Finish times of every possible draw, and the time at which the budget ends.
    count, budget = queue.agg(F.count(F.lit(1)), F.sum("size")).first()
    turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    slots = max(1, repeats * count // GROUP_ROWS)
    draws = queue.select("*", turn.alias("_turn")).select("*", finish(F.col("_turn")).alias("_finish")).where(
        "_finish IS NOT NULL").select(
        "size", "_finish", F.floor(F.least(F.col("_finish"), F.lit(float(repeats + 1))) * slots).alias("_slot"))
    totals = draws.groupBy("_slot").agg(F.sum("size").alias("_sum"))
    reached = F.sum("_sum").over(Window.orderBy("_slot"))
    last = (totals.withColumn("_reached", reached).where(F.col("_reached") > F.lit(budget or 0))
            .orderBy("_slot").select("_slot", (F.col("_reached") - F.col("_sum")).alias("_before")).first())
    if last is None:
        end = float("inf")
    else:
        in_slot = F.sum("size").over(Window.partitionBy("_slot").orderBy("_finish"))
        end = draws.where(F.col("_slot") == last["_slot"]).withColumn("_in", in_slot).where(
            F.col("_in") + F.lit(last["_before"]) <= F.lit(budget)).agg(F.max("_finish")).first()[0]
        if end is None:
            end = draws.where(F.col("_slot") < last["_slot"]).agg(F.max("_finish")).first()[0]
        end = float("-inf") if end is None else end
    taken = sum((F.when(finish(F.lit(t)) <= F.lit(end), 1).otherwise(0) for t in range(repeats)), F.lit(0))
    is_passed = F.col("_key") == F.col("_pass_key")
    most = queue.groupBy("source", is_passed.alias("_passed"), taken.alias("_taken")).agg(F.max("_key").alias("_last"))
    others, own = F.when(~F.col("_passed"), F.col("_taken")), F.when(F.col("_passed"), F.col("_taken"))
    cut = most.groupBy("source").agg(
        F.min(others).alias("_least"), F.max(others).alias("_most"), F.max_by("_last", others).alias("until"),
        F.max(own).alias("passed_copies"), F.max(F.when(F.col("_passed"), F.col("_last"))).alias("passed"))
    return null_safe(targets, cut, ["source"], "left").select(
        "source", "source_size", "target", F.coalesce("_least", "passed_copies", F.lit(0)).alias("copies"),
        F.coalesce(F.col("_most") - F.col("_least"), F.lit(0)).alias("more"), "until", "passed", "passed_copies")


def document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, source, its words and its place in the random order."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw_key(seed).alias("_key"))


def _times(key: Column) -> Column:
    """How often a document is drawn, given its source's row of the plan."""
    more = F.when(key <= F.col("until"), F.col("more")).otherwise(0)
    return F.when(key == F.col("passed"), F.col("passed_copies")).otherwise(F.col("copies") + more).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` in the mixed proportions: a document drawn n times is returned n times.

    Needs doc_id, source and text; other columns are kept.  Rows that repeat
    both doc_id and text are drawn alike.  Texts without words (NULL and empty ones
    too) take none of the budget and are drawn like their neighbours in the
    random order; a source without any words is left out.
    """
    plan = draw_plan(settle(document_sizes(docs, seed), "mix_sizes"), weights, repeats)
    times = null_safe(docs.select(F.struct("*").alias("_doc"), "source", draw_key(seed).alias("_key")), plan, ["source"]).select(
        "_doc", _times(F.col("_key")).alias("_times")).where("_times > 0")
    return times.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target.

    Every document is returned.  NULL sources form one source, NULL texts have
    size 0, and repeats count each time.
    """
    sizes = settle(document_sizes(read_table(spark, root, "documents")), "mix_sizes")
    return null_safe(sizes, draw_plan(sizes), ["source"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("_key"))).alias("taken"))
