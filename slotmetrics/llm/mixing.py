"""Mixing sources to target weights, with built-in functions only.

A source that is wanted more than once is first taken in complete epochs. The rest of its budget is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key, divided by
its quality, and documents are taken by rising key. One that would overshoot the budget is passed over.

No source is ever sorted in one task. Keys fall into ordered buckets, a prefix sum over the buckets finds the
one in which the budget ends, and only that bucket is sorted. That gives one cutoff per source. What is left of
the budget is then less than one document, and is filled from the next keys, a bounded number at a time.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from slotmetrics.llm.frames import (
    look_up,
    hash_to_uniform,
    unique_column_name,
    with_struct_fields,
)
from slotmetrics.llm.spans import make_struct
from slotmetrics.operators.ordering import add_row_numbers, top_n_per_group
from slotmetrics.sources.storage import materialize

# Adds a ``weight`` to a table with one row for each ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-6
# How many further keys of a source are tried in one pass. It has no effect on the result.
KEYS_PER_PASS = 1000

# Sizes are whole numbers, so a source that is this near its target cannot come nearer.
_TARGET_TOLERANCE = 0.5
# Rows that agree in these cannot be told apart by the sample. They are counted, and taken by number.
_GROUP_COLUMNS = ("source", "key", "size")


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; 0 for a null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def prose_quality(text: Column) -> Column:
    """A quality for unscored texts: 1 for plain prose, and a half if one character in fifty is a digit or symbol."""
    clutter = regexp_count(text, lit(r"[0-9#$%&*+<=>@^_|~{}]"))
    return 1 / (1 + 50 * coalesce(try_divide(clutter, length(text)), lit(0.0)))


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weigh sources by name. Any other source, the null one included, gets ``default``."""
    named = (
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    )
    weight = coalesce(*named, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal the weights out in turn to the sources, sorted by code point with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        weight = lit([float(value) for value in cycle])[
            (col("pos") % len(cycle)).cast("int")
        ]
        return (
            add_row_numbers(sources, [asc_nulls_last("source")])
            .withColumn("weight", weight)
            .drop("pos")
        )

    return weigh


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, its ``copies`` and the size ``taken``.

    The sources divide ``share`` of all sizes by weight. No target exceeds ``max_epochs`` times its source; the
    excess is shared again. Documents are taken whole. When no further one fits, the smallest of the others is
    exchanged for the last ones taken, if that comes nearer. So a source misses its target by at most half a document,
    and mostly by a word or two.

    Null is a source like any other, and a source without weight gets nothing. A null or negative size is 0, a
    null quality is 1, and a quality of 0 or less comes last. Rows with the same id draw the same number, and rows
    without one draw by their size and quality. Of rows with equal keys, as many are taken as the budget pays for.
    """
    size = greatest(size.cast("bigint"), lit(0))
    weight = greatest(
        coalesce(nanvl(quality.cast("double"), lit(1.0)), lit(1.0)), lit(MIN_QUALITY)
    )
    stand_in = when(col(doc_id).isNull(), xxhash64(size, weight))
    key = -log(hash_to_uniform(lit(seed), col(doc_id), stand_in)) / least(
        weight, lit(1 / MIN_QUALITY)
    )

    group = col(source).alias("source"), key.alias("key"), size.alias("size")
    drawn = materialize(documents.select(*group))
    sources = weighting(drawn.groupBy("source").agg(F.sum("size").alias("source_size")))
    budgets = materialize(_compute_budgets(materialize(sources), share, max_epochs))
    plans = materialize(_with_cutoffs(drawn, budgets))

    packed = documents.select(struct("*").alias("row"), *group)
    planned = look_up(
        packed, col("source"), plans.select("source", struct("*")), "plan"
    )
    sampled = _with_sampled_flag(planned, _compute_corrections(drawn, plans))
    copies = col("plan.epochs") + col("is_sampled").cast("int")
    taken = (copies * col("size")).alias("taken")
    figures = struct(
        "size", "plan.source_size", "plan.target", copies.alias("copies"), taken
    )
    name = unique_column_name(documents, "figures")
    return with_struct_fields(
        sampled.select("row.*", figures.alias(name)), col(name)
    ).drop(name)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, with its ``epoch`` from 0."""
    return mixed.withColumn(
        "epoch", explode(F.slice(sequence(lit(0), "copies"), 1, "copies"))
    )


def _compute_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Each source's ``target``, as complete ``epochs`` and a ``remainder``."""
    size = col("source_size")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = size * max_epochs

    # The level is the target per unit of weight. Every pass raises it and caps more sources, until none is added.
    level = 0.0
    while True:
        capped = cap <= weight * level
        spare = share * F.sum(size) - F.sum(when(capped, cap).otherwise(0))
        raised = sources.agg(try_divide(spare, F.sum(when(~capped, weight)))).first()[0]
        if raised is None or raised <= level:
            break
        level = raised

    target = least(cap.cast("double"), weight * level)
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _with_cutoffs(drawn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add the ``cutoff`` up to which a source's remainder pays for all keys, and what is ``left`` of it then."""
    # On this scale both the rows of a bucket and the buckets of a source grow with the root of all rows.
    buckets_per_doubling = max(1, math.isqrt(drawn.count()) // 8)
    bucketed = drawn.withColumn("bucket", floor(log2("key") * buckets_per_doubling))
    size, left = col("size"), col("left")

    def size_before(order: str) -> Column:
        return F.sum(size).over(Window.partitionBy("source").orderBy(order)) - size

    buckets = bucketed.groupBy("source", "bucket").agg(
        F.sum(size).alias("size"), F.max("key").alias("key")
    )
    buckets = look_up(
        buckets, col("source"), budgets.select("source", "remainder"), "left"
    )
    buckets = materialize(
        buckets.withColumn("left", left - size_before("bucket")).filter(left > 0)
    )

    place = struct("source", "bucket")
    last = look_up(
        bucketed, place, buckets.filter(size > left).select(place, left), "left"
    ).filter(left.isNotNull())
    last = last.groupBy("source", "key", "left").agg(F.sum(size).alias("size"))
    last = last.withColumn("left", left - size_before("key"))
    paid = last.unionByName(buckets.drop("bucket")).filter(size <= left)
    ends = paid.groupBy("source").agg(
        F.max(make_struct(cutoff=col("key"), left=left - size))
    )
    planned = look_up(budgets, col("source"), ends, "end")
    return planned.select(
        *budgets.columns, "end.cutoff", coalesce("end.left", "remainder").alias("left")
    )


def _is_within_cutoff() -> Column:
    return (col("key") <= col("plan.cutoff")).eqNullSafe(True)


def _compute_corrections(drawn: DataFrame, plans: DataFrame) -> DataFrame:
    """Groups that bring a source nearer than its cutoff, with their ``count`` and the ``change`` in rows taken."""
    size = col("size")
    count = col("count")
    change = col("change")
    planned = look_up(
        drawn, col("source"), plans.select("source", struct("cutoff", "left")), "plan"
    )
    groups = (
        planned.filter((col("plan.left") > _TARGET_TOLERANCE) & (size > 0))
        .groupBy(*_GROUP_COLUMNS, "plan")
        .count()
    )
    paid = when(_is_within_cutoff(), count).otherwise(0).alias("paid")
    groups = materialize(groups.select(*_GROUP_COLUMNS, count, "plan.left", paid))
    fillers = _greedy_fill(groups.withColumn("offered", count - col("paid")))

    totals = (F.max(name).alias(name) for name in ("count", "left", "paid", "change"))
    filled = groups.withColumn("change", lit(0)).unionByName(
        fillers, allowMissingColumns=True
    )
    filled = (
        filled.groupBy(*_GROUP_COLUMNS)
        .agg(*totals)
        .withColumn("offered", col("paid") + change)
    )
    smallest = F.min(
        when(col("offered") < count, struct("size", "key", "count"))
    ).alias("smallest")
    ends = filled.groupBy("source").agg(
        smallest, (F.max("left") - F.sum(change * size)).alias("missing")
    )
    added = ends.filter(
        col("smallest").isNotNull() & (col("missing") > _TARGET_TOLERANCE)
    )
    added = materialize(
        added.select("source", "smallest.*", "missing", lit(1).alias("change"))
    )

    backwards = {"key": -col("key")}
    overshot = look_up(
        filled, col("source"), added.select("source", size - col("missing")), "left"
    )
    given_back = _greedy_fill(overshot.withColumns(backwards)).withColumns(
        backwards | {"change": -change}
    )
    of_source = Window.partitionBy("source")
    is_nearer = F.sum(change * size).over(of_source) <= 2 * F.max("missing").over(
        of_source
    )
    exchanges = added.unionByName(given_back, allowMissingColumns=True).withColumn(
        "is_nearer", is_nearer
    )
    changes = fillers.union(exchanges.filter("is_nearer").select(fillers.columns))
    return materialize(
        changes.groupBy(*_GROUP_COLUMNS).agg(
            F.max(count).alias("count"), F.sum(change).alias("change")
        )
    )


def _greedy_fill(groups: DataFrame) -> DataFrame:
    """Go through each source's groups by key, and pick as ``change`` the ``offered`` rows that fit what is ``left``."""

    def pick(so_far: Column, group: Column) -> Column:
        change = least(group["offered"], floor(so_far["left"] / group["size"]))
        picks = array_append(
            so_far["picks"], group.withField("change", change).dropFields("offered")
        )
        return when(
            change > 0,
            make_struct(left=so_far["left"] - change * group["size"], picks=picks),
        ).otherwise(so_far)

    no_picks = array().cast(
        "array<struct<key: double, size: bigint, count: bigint, change: bigint>>"
    )
    in_order = sort_array(collect_list(struct("key", "size", "count", "offered")))
    place = struct("key", "size")
    walked = aggregate(
        in_order, make_struct(left=F.max("left"), picks=no_picks), pick
    ).alias("walked")
    pending, passes = groups, []
    while True:
        fitting = pending.filter(
            (col("offered") > 0) & col("size").between(1, col("left"))
        )
        following = top_n_per_group(
            fitting, ["source"], ["key", "size"], KEYS_PER_PASS
        ).groupBy("source")
        done = materialize(
            following.agg(
                walked, F.max(place).alias("tried"), F.count("*").alias("keys")
            )
        )
        passes.append(done.select("source", inline("walked.picks")))
        unfinished = done.filter(
            (col("keys") == KEYS_PER_PASS) & (col("walked.left") >= 1)
        )
        if unfinished.isEmpty():
            return reduce(DataFrame.union, passes)
        states = unfinished.select("source", struct("walked.left", "tried"))
        pending = look_up(groups, col("source"), states, "state").filter(
            place > col("state.tried")
        )
        pending = pending.withColumn("left", col("state.left"))


def _with_sampled_flag(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add whether each row ``is_sampled``. Only the rows of groups that are taken in part have to be numbered."""
    group = struct(*_GROUP_COLUMNS)
    count = col("correction.count")
    change = col("correction.change")
    corrections = corrections.select(
        group, struct("count", "change").alias("correction")
    ).filter(change != 0)
    marked = look_up(rows, group, corrections, "correction")
    marked = marked.withColumn("is_sampled", coalesce(change > 0, _is_within_cutoff()))
    is_split = (F.abs(change) < count).eqNullSafe(True)
    if corrections.filter(is_split).isEmpty():
        return marked
    # The serial number only spreads equal rows over several tasks; which of them are taken makes no difference.
    split = materialize(
        marked.filter(is_split).withColumn("serial", monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        split, [*_GROUP_COLUMNS, xxhash64(to_json("row")), "serial"]
    )
    numbered = look_up(
        numbered,
        group,
        numbered.groupBy(group.alias("group")).agg(F.min("pos")),
        "first",
    )
    numbered = numbered.withColumn(
        "is_sampled", col("pos") - col("first") < pmod(change, count)
    )
    return marked.filter(~is_split).union(numbered.select(marked.columns))
