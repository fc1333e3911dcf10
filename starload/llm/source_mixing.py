"""Mix sources to target weights along a curriculum.

Every source has a target share of all words and a schedule that says when in
training it is wanted. The schedule is a weight that moves in a straight line
from `early` to `late` over the run; its integral, scaled to the target, is how
many of the source's words are wanted up to each moment. A document's place in
its source's word count is turned back through that integral into a training
position between 0 and 1. Sources that are wanted more than they hold start over,
at most `MAX_PASSES` times. Sorting by position gives the training order.

Documents are taken whole. So that one book does not make its source miss the
target, the few long documents of each source are settled first, and the others
fill up what these leave.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import written

MAX_PASSES = 3
#: Weights of the sources in name order, repeating.
WEIGHTS = (1, 2, 3)
#: (early, late) demand of the sources in name order, repeating: fading, steady, growing.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Parts of each source whose word counts are summed on their own, so that one
#: large source is spread over many tasks.
PARTS = 4096
#: A document is long when it holds more than this part of its source's words, so a
#: source has fewer than a thousand of them.
LONG_FROM = 0.001
WORDS = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source, from one row per source (source, source_size).

    Sources share all words by weight. One that would need more than
    `max_passes` times its size stops there, and the others share the excess by
    weight. With sources ordered by how soon they are full, the level that is left
    for the open ones rises while sources fill up and falls after that: its peak
    is the common level, and each source gets that times its weight or its limit.
    """
    by_name, n = Window.orderBy(F.col("source").asc_nulls_last()), len(weights)
    order = F.row_number().over(by_name) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (order % len(values)).cast("int") + 1)
    named = sizes.select(
        "source", "source_size", pick([float(w) for w in weights]).alias("weight"),
        pick([s[0] for s in schedules]).alias("early"), pick([s[1] for s in schedules]).alias("late"),
        (max_passes * F.col("source_size")).alias("limit"),
    )
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = named.withColumn("level", left / open_weight).withColumn("common", F.max("level").over(everyone))
    return shared.select(
        "source", "source_size", "early", "late",
        F.least(F.col("limit").cast("double"), F.col("common") * F.col("weight")).alias("target"),
    )


def position(share: Column, early: Column, late: Column) -> Column:
    """The moment by which a source has delivered `share` of its target: its integrated schedule, inverted."""
    total, slope = (early + late) / 2, late - early
    root = F.sqrt(early * early + 2 * slope * share * total)
    return F.when(F.abs(slope) < 1e-12, share).otherwise((root - early) / slope)


def place_long(rows: pa.Table) -> pa.Table:
    """Shares of the target at which each long document of one source is due.

    From the longest to the shortest, each is taken once more when the words wanted
    so far are short by over half of it; what is then missing or too much passes on
    to the next, so the error shrinks with the documents. A document that would leave
    the shorter ones too little, or more than they can fill, is taken less or more often.
    """
    size, rank = rows["size"].to_numpy(), rows["rank"].to_numpy()
    passes = rows["target"][0].as_py() / rows["source_size"][0].as_py()
    whole, missing, copies = int(passes), 0.0, np.zeros(len(size), np.int64)
    wanted, shorter = rows["target"][0].as_py(), rows["source_size"][0].as_py()
    for at in np.lexsort((rank, -size)):
        missing += passes * size[at]
        shorter -= size[at]
        fair = min(max(math.ceil(missing / size[at] - 0.5), whole), whole + 1)
        least = math.ceil((wanted - (whole + 1) * shorter) / size[at] - 1e-9)
        most = math.floor((wanted - whole * shorter) / size[at] + 1e-9)
        copies[at] = max(0, min(max(fair, least), most, MAX_PASSES))
        missing -= copies[at] * size[at]
        wanted -= copies[at] * size[at]
    order, middle = np.argsort(rank, kind="stable"), np.empty(len(size))
    middle[order] = (np.cumsum(size[order]) - size[order] / 2) / size.sum()
    shares = []
    for n, m in zip(copies.tolist(), middle.tolist()):
        turns = passes if n <= math.ceil(passes) else n
        shares.append([(k + m * min(1.0, turns - k)) / turns for k in range(n)])
    return rows.drop_columns(["rank"]).append_column("shares", pa.array(shares, pa.list_(pa.float64())))


def place_others(rows: DataFrame, taken: DataFrame, parts: int) -> DataFrame:
    """The same for all other documents, which share what the long ones leave of the target.

    `taken` has the words of long documents taken per source. A document is due in
    each pass in which the middle of it is still wanted.
    """
    rows = rows.withColumn("part", F.shiftrightunsigned("rank", 40) % parts)
    by_part = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.first("target").alias("target"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select(
        "source", "part", "target", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"),
        F.sum("part_size").over(Window.partitionBy("source")).alias("held"),
    ).alias("p").join(taken.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")), "left").select(
        "p.source", "part", "offset", "held", (F.col("target") - F.coalesce("taken", F.lit(0))).alias("wanted")
    )
    within = Window.partitionBy("source", "part").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d").join(
        offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.part") == F.col("o.part"))
    )
    middle = F.col("offset") + F.col("inside") + F.col("size") / 2
    shares = F.array(*(F.when(F.col("wanted") > 0, (middle + k * F.col("held")) / F.col("wanted")) for k in range(MAX_PASSES)))
    return placed.select("id", "d.source", "size", "source_size", "early", "late", "target", F.filter(shares, lambda s: s < 1).alias("shares"))


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", parts: int = PARTS
) -> DataFrame:
    """Words taken from every document and its training positions, in the order of the first.

    The order inside a source is a hash of the id and size, so reruns agree.
    `positions` has one entry for each time a document is taken. Null and empty
    texts have size 0 and are placed but add no words; a null source is a source of
    its own. Rows that repeat an id count as documents of their own.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size")
    )
    sized = written(sized.withColumn("rank", F.xxhash64("id", "size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    known = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", *(f"t.{c}" for c in ("source_size", "early", "late", "target"))
    )
    is_long = F.col("size") > LONG_FROM * F.col("source_size")
    schema = f"id {sized.schema['id'].dataType.simpleString()}, source string, size bigint, source_size bigint, early double, late double, target double, shares array<double>"
    long = written(known.where(is_long).groupBy("source").applyInArrow(place_long, schema), "long")
    taken = long.groupBy("source").agg(F.sum(F.col("size") * F.size("shares")).alias("taken"))
    return (
        long.unionByName(place_others(known.where(~is_long), taken, parts))
        .withColumn("positions", F.transform("shares", lambda s: position(s, F.col("early"), F.col("late"))))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .withColumn("position", F.element_at(F.concat("positions", F.array(F.lit(1.0))), 1))
        .orderBy("position", "id")
        .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken", "positions")
    )
