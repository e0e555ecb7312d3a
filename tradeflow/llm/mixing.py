"""Interleaving sources to target weights by Pfair scheduling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def natural_shares(docs: DataFrame, exponent: float = 0.7, fineness: int = 32) -> DataFrame:
    """Target weights that follow a source's size to a power below 1, so that
    small sources are seen more often: ``source, share``, whole numbers of at
    least 1. An average source has a share of ``fineness``. The running total of
    shares is what gets rounded, so many small sources together take no more or
    less than their due from a large one."""
    sizes = docs.groupBy(_source(docs).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("size"))
    everything = Window.partitionBy()  # one row per source
    so_far = F.sum("exact").over(everything.orderBy("source").rowsBetween(Window.unboundedPreceding, 0))
    exact = sizes.withColumn("exact", F.lit(fineness) * F.col("size") / F.avg("size").over(everything)).withColumn("so_far", so_far)
    share = F.round("so_far") - F.round(F.col("so_far") - F.col("exact"))
    return exact.select("source", F.greatest(F.lit(1), share).cast("long").alias("share"))


def _source(docs: DataFrame) -> Column:
    return F.coalesce(docs["source"].cast("string"), F.lit(""))


_PLACES = 1 << 20  # sources that one cycle can tell apart


def _cycle_slots(quotas: Column, slots: Column) -> Column:
    """The schedule of one cycle: an array of ``source, own``, the slots that
    each source gets, in order.

    ``quotas`` is an array of ``source, quota``, its blocks in the cycle, which
    add up to ``slots``. Block j of a source with quota q in a cycle of m slots
    may start at slot floor(j * m / q) and must be done by ceil((j + 1) * m / q).
    Every slot goes to the released block with the earliest deadline, ties to
    the first source.
    """

    def block(own: Column, quota: Column, place: Column) -> Column:
        number = F.size(own).cast("long")
        # Deadline and place share one number, so that the least one wins.
        return F.struct(
            F.when(number < quota, F.floor(number * slots / quota)).alias("release"),
            (F.ceil((number + 1) * slots / quota) * _PLACES + place).alias("turn"),
            own.alias("own"),
        )

    def step(following: Column, slot: Column) -> Column:
        turns = F.transform(following, lambda n: F.when(n["release"] <= slot, n["turn"]))

        def give(blocks: Column, at: Column) -> Column:
            own = F.concat(F.get(blocks, at)["own"], F.array(slot))
            given = F.array(block(own, F.get(quotas, at)["quota"], at))
            return F.concat(F.slice(blocks, F.lit(1), at), given, F.slice(blocks, at + 2, F.size(blocks)))

        # As an element, the chosen place is worked out once a slot.
        return F.aggregate(F.array((F.array_min(turns) % _PLACES).cast("int")), following, give)

    start = F.transform(quotas, lambda q, i: block(F.array().cast("array<bigint>"), q["quota"], i))
    named = lambda blocks: F.transform(blocks, lambda n, i: F.struct(F.get(quotas, i)["source"].alias("source"), n["own"].alias("own")))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1), start, step, named)


def cycle_runs(sources: DataFrame) -> DataFrame:
    """Runs of equal cycles for ``sources(source, share, blocks)``.

    In each cycle a source puts in ``share`` blocks, in its last one what it
    has left; when a source has ended, the others go on at their own ratio.
    Returns ``first_cycle, base`` (slots before the run), ``slots`` (of one
    cycle) and ``quotas`` (``source, quota`` of the sources that take part).
    There are at most two runs a source, however many documents there are.
    """
    mix = sources.where("blocks > 0").groupBy().agg(F.array_sort(F.collect_list(F.struct("source", "share", "blocks"))).alias("mix"))
    whole = lambda s: F.floor(s["blocks"] / s["share"])
    starts = F.array_distinct(F.flatten(F.transform("mix", lambda s: F.array(F.lit(0).cast("long"), whole(s), whole(s) + 1))))
    quota = lambda s: F.least(s["share"], s["blocks"] - s["share"] * F.col("first_cycle"))
    return (
        mix.where(F.size("mix") > 0).select("mix", F.explode(starts).alias("first_cycle"))
        .select(
            "first_cycle",
            F.aggregate("mix", F.lit(0).cast("long"), lambda a, s: a + F.least(s["blocks"], s["share"] * F.col("first_cycle"))).alias("base"),
            F.filter(F.transform("mix", lambda s: F.struct(s["source"].alias("source"), quota(s).alias("quota"))), lambda q: q["quota"] > 0).alias("quotas"),
        )
        .where(F.size("quotas") > 0)
        .withColumn("slots", F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["quota"]))
    )


def schedule(runs: DataFrame) -> DataFrame:
    """Pfair schedule of the cycle of each run: ``source, first_cycle, base,
    slots`` and ``own``, the source's slots in the cycle, in order. Runs are
    worked out side by side."""
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        runs.repartition(tasks, "first_cycle")
        .select("first_cycle", "base", "slots", F.explode(_cycle_slots(F.col("quotas"), F.col("slots"))).alias("of"))
        .select("of.source", "first_cycle", "base", "slots", "of.own")
    )


def mix(docs: DataFrame, shares: DataFrame | None = None, block: int = 16, seed: int = 17, pieces: int = 1024) -> DataFrame:
    """Give every row of ``docs(doc_id, source, ...)`` its place in a mixture
    that follows target weights from the first document to the last.

    Each source is put into a random order that depends on ``seed`` and cut
    into blocks of ``block`` rows. Blocks take turns so that after any number
    of slots each source is less than one block away from its share of them,
    among the sources that still have blocks. ``shares(source, share)`` has
    whole-number weights; without it they come from ``natural_shares``. A
    source that it doesn't name counts as having share 1.

    Returns ``doc_id, source, share, slot, position`` (``position``: 0-based
    within the slot's block) and ``row``, a struct of the input columns, so
    extra columns can't clash. No row is dropped or repeated. A null source is
    the source named by the empty text; null or repeated ids are ordered by
    the hash alone; an empty table gives no rows.
    """
    shares = natural_shares(docs) if shares is None else shares.select(F.coalesce("source", F.lit("")).alias("source"), "share")
    # A source is numbered piece by piece in hash order, so a large one is spread over tasks.
    order = F.xxhash64(F.lit(seed), docs["doc_id"])
    rows = docs.select(
        F.struct("*").alias("row"), docs["doc_id"].alias("doc_id"), _source(docs).alias("source"), order.alias("order"),
        F.pmod(F.shiftrightunsigned(order, 32), F.lit(pieces)).alias("piece"),
    )
    counts = rows.groupBy("source", "piece").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    sizes = counts.groupBy("source").agg(F.ceil(F.sum("rows") / block).alias("blocks"))
    sizes = sizes.join(shares, "source", "left").withColumn("share", F.coalesce("share", F.lit(1)).cast("long"))
    runs = cycle_runs(sizes)
    # Each piece gets the runs that its own rows fall into.
    cycle = lambda row: F.floor(row / block / F.col("share"))
    starts = runs.select("first_cycle", F.explode("quotas.source").alias("source"))
    starts = starts.groupBy("source").agg(F.array_sort(F.collect_list("first_cycle")).alias("starts"))
    begun = F.filter("starts", lambda c: c <= cycle(F.col("before")))
    needed = F.filter("starts", lambda c: (c >= F.array_max(begun)) & (c <= cycle(F.col("before") + F.col("rows") - 1)))
    pieces_plan = (
        offsets.join(sizes.select("source", "share"), "source").join(starts, "source")
        .select("source", "piece", "before", "share", F.explode(needed).alias("first_cycle"))
        .join(schedule(runs), ["source", "first_cycle"])
        .groupBy("source", "piece", "before", "share")
        .agg(F.array_sort(F.collect_list(F.struct("first_cycle", "base", "slots", "own"))).alias("runs"))
    )
    within = Window.partitionBy("source", "piece").orderBy("order")
    placed = (
        rows.withColumn("nth", F.row_number().over(within)).join(pieces_plan, ["source", "piece"])
        .withColumn("number", F.col("before") + F.col("nth") - 1).withColumn("block", F.floor(F.col("number") / block))
        .withColumn("cycle", F.floor(F.col("block") / F.col("share")))
        .withColumn("run", F.element_at(F.filter("runs", lambda r: r["first_cycle"] <= F.col("cycle")), -1))
    )
    slot = (
        F.col("run.base") + (F.col("cycle") - F.col("run.first_cycle")) * F.col("run.slots")
        + F.get("run.own", (F.col("block") - F.col("cycle") * F.col("share")).cast("int"))
    )
    return placed.select("doc_id", "source", "share", slot.alias("slot"), F.pmod("number", F.lit(block)).alias("position"), "row")


def mixed_order(docs: DataFrame, shares: DataFrame | None = None, block: int = 16, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` themselves, sorted into the order of the mixture."""
    return mix(docs, shares, block, seed).orderBy("slot", "position").select("row.*")
