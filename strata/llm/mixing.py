"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equal word counts. The slots of
the mix are the points of the van der Corput sequence, mapped through the cumulative weights
to sources, so every stretch of the mix has nearly the target proportions. The n-th slot of a
source takes its n-th block, starting over when the blocks run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.documents import read_documents
from strata.operators.joins import bounded_broadcast
from strata.operators.windows import assign_surrogate_keys
from strata.session import materialize

#: Words in a block; sources with few words get at least MIN_BLOCKS smaller ones.
BLOCK_WORDS = 1024
MIN_BLOCKS = 200
WEIGHTS = (3, 1, 2)
#: Rows whose running totals one task computes, and slots that one row is expanded to at once.
RUN = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Split ``share`` of all words among the sources by weight, none above ``most`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``; other columns are kept. Adds
    ``number`` (from 1, in code point order, null last), which deals out the weights in turn, and
    ``target``. What a source cannot take is shared again by weight, until every target is the
    smaller of the source's limit and one common multiple of its weight. Each round of sharing is
    one aggregate over the sources.
    """
    numbered = assign_surrogate_keys(sizes, "number", [F.col("source").isNull(), "source"])
    turn = ((F.col("number") - 1) % len(weights) + 1).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), turn).cast("double")
    limited = materialize(numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most)))
    multiple = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * multiple
        words, reached, open_weight = limited.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (words * share - (reached or 0.0)) / open_weight
        if raised <= multiple:
            break
        multiple = raised
    return limited.withColumn("target", F.least("limit", F.col("weight") * multiple)).drop("weight", "limit")


def _running(rows: DataFrame, group: str, spread: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the total of ``amount`` over the rows before each one in its group, which must not be null.

    Groups are split into runs by ``spread``; one window adds up the runs' totals and another the
    rows within each run, so no task holds a whole group.
    """
    rows = rows.withColumn("_run", spread)
    runs = rows.groupBy(group, "_run").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(runs, [group, "_run"]).withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_run", "_within", "_before"))


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """Add to ``source_targets`` each source's ``blocks``, its ``slots`` in the mix and its ``first`` point.

    The points from ``first`` on, as many as the source has slots, are its part of the cumulative weights.
    """
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least("source_size", F.lit(MIN_BLOCKS)))
    slots = F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long")
    plan = source_targets(sizes, weights, share, most).withColumn("blocks", blocks).withColumn("slots", slots)
    plan = _running(plan.withColumn("_all", F.lit(0)), "_all", F.floor(F.col("number") / RUN), ["number"],
                    F.col("slots"), "first")
    return materialize(plan.drop("_all"))


def block_start(block: Column, size: Column, blocks: Column) -> Column:
    """First word of a block where ``size`` words are cut into ``blocks``, the first ones a word longer if need be."""
    return block * F.floor(size / blocks) + F.least(block, size % blocks)


def block_of(word: Column, size: Column, blocks: Column) -> Column:
    """Number of the block that holds a word."""
    width, longer = F.floor(size / blocks), size % blocks
    return F.when(word < longer * (width + 1), F.floor(word / (width + 1))).otherwise(
        longer + F.floor((word - longer * (width + 1)) / width))


def schedule(plan: DataFrame) -> DataFrame:
    """Give every slot of the mix a source and a block: ``slot``, ``number`` (the source's), ``block``.

    The slot of a point is the point with its bits in reverse. Slots of points beyond the last source
    stay free, so slots give an order and are no gap-free numbers. Sources are expanded in two steps, so no
    row becomes more than RUN slots at once.
    """
    bits = max(1, (plan.agg(F.sum("slots")).first()[0] or 0).bit_length())
    parts = plan.where("slots > 0").select("number", "blocks", "slots", "first", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("slots") - 1, F.lit(RUN).cast("long"))).alias("part")).repartition("number", "part")
    points = parts.select("number", "blocks", "slots", F.explode(F.sequence(
        F.col("first") + F.col("part"), F.col("first") + F.least(F.col("part") + RUN, "slots") - 1)).alias("point"))
    slots = points.withColumn("slot", F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long"))
    # A source's slots lie evenly, so equal stretches of the mix hold about RUN of them each.
    stretch = F.greatest(F.floor(F.lit(1 << bits) / F.ceil(F.col("slots") / RUN)), F.lit(1))
    ranked = _running(slots.drop("point"), "number", F.floor(F.col("slot") / stretch), ["slot"], F.lit(1), "rank")
    return ranked.select("slot", "number", (F.col("rank") % F.col("blocks")).alias("block"))


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Say how many words of each document the mix takes.

    Returns one row per input row: ``key``, ``size`` (its words), ``source_size``, ``target`` (its
    source's words in the mix) and ``taken`` (words taken of it, repeats counted). A null source
    is a source of its own; null texts have no words, and nothing is taken of them. Repeated rows
    are mixed as separate documents. The order of documents follows a hash of their keys, so
    reruns agree. Other columns are not read.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
        words.alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    plan = plan_sources(sizes, weights, share, most)
    taken = schedule(plan).groupBy("number", "block").count()

    joined = rows.join(bounded_broadcast(plan), rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    runs = F.ceil(F.col("documents") / RUN)
    placed = _running(joined.where("size > 0").withColumn("shuffled", F.xxhash64("key")), "number",
                      F.pmod(F.xxhash64("shuffled"), runs), ["shuffled", "key", "size", "row"], F.col("size"), "start")
    cut = [F.col("source_size"), F.col("blocks")]
    pieces = placed.select(
        "row", "number", "source_size", "blocks", "start", (F.col("start") + F.col("size")).alias("end"),
        F.explode(F.sequence(block_of(F.col("start"), *cut), block_of(F.col("start") + F.col("size") - 1, *cut))).alias("block"))
    words = F.least("end", block_start(F.col("block") + 1, *cut)) - F.greatest("start", block_start(F.col("block"), *cut))
    mixed = (pieces.withColumn("words", words).join(taken, ["number", "block"])
             .groupBy("row").agg(F.sum(F.col("words") * F.col("count")).alias("taken")))
    return (joined.join(mixed, "row", "left")
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table."""
    return mix_sources(read_documents(spark, sf_dir))
