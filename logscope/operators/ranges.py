"""Range lookup: attach the label of the inclusive range rule covering a number.

Spark plans a bare ``between`` join as a nested-loop join, comparing every
row with every rule. Here each rule is expanded to the fixed-width bins it
touches (``number >> shift``), so the join gets an equality key on the bin
and keeps ``between`` only as a residual check. With disjoint rules an
address falls in one bin and matches at most one rule, so no
de-duplication is needed, and R disjoint rules expand to at most
R + 2**(32 - shift) bin rows.

:func:`build_range_index` runs one small job over the rules that both
rejects overlapping rules and measures the expanded size, which decides
between a broadcast hash join (size below the limit) and a shuffled
sort-merge join that never gathers the rules on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.sources.storage import ensure_checkpoint_dir

DEFAULT_SHIFT = 16
# Disjoint rules expand to at most R + 2**(32 - shift) bin rows, so the
# shift is kept at 12 or more (at most about a million extra rows).
MIN_SHIFT = 12
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
MISS_LABEL = "unknow"

# Rough bytes per expanded bin row in a broadcast hash relation, besides the label text.
_BIN_ROW_BYTES = 64


class OverlappingRulesError(ValueError):
    """Two distinct rules share at least one address."""


@dataclass(frozen=True)
class RangeIndex:
    """Rules expanded to bins, with the join strategy chosen for them."""

    bins: DataFrame
    shift: int
    broadcast: bool
    bin_rows: int
    estimated_bytes: int


def expand_to_bins(rules: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """One row per (rule, bin it touches), with the bin in column ``bin``."""
    first = F.shiftright(F.col("start_ip"), shift)
    last = F.shiftright(F.col("end_ip"), shift)
    return rules.withColumn("bin", F.explode(F.sequence(first, last)))


def overlap_flags(binned: DataFrame) -> Column:
    """Within one bin's rules ordered by start, flag rules that overlap another.

    A rule overlaps an earlier one exactly when its start is at most the
    largest end before it, and a later one exactly when its end reaches the
    next start. Overlapping rules always share a bin, so the per-bin check
    finds every overlap without a global ordering.
    """
    order = Window.partitionBy("bin").orderBy("start_ip", "end_ip", "province")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(
        (F.col("start_ip") <= F.max("end_ip").over(before))
        | (F.col("end_ip") >= F.lead("start_ip").over(order)),
        F.lit(False),
    )


def overlapping_rules(rules: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """The distinct rules that share an address with a different rule."""
    binned = expand_to_bins(rules, shift)
    flagged = binned.withColumn("overlaps", overlap_flags(binned))
    return flagged.where("overlaps").select("start_ip", "end_ip", "province").distinct()


def build_range_index(
    rules: DataFrame,
    shift: int = DEFAULT_SHIFT,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    allow_broadcast: bool = True,
) -> RangeIndex:
    """Check rules ``(start_ip, end_ip, province)`` and prepare them for lookups.

    Repeated rules are allowed and count once: the bin rows are shuffled
    once on the bin, de-duplicated there, and checked by the per-bin window
    on the same partitioning, so the whole check costs a single exchange.
    The checked bin rows are checkpointed, so lookups reuse them instead of
    parsing the rules again, while a later index always reads the rules as
    they are then. Raises :class:`OverlappingRulesError` when two distinct rules share an
    address, since a join would then count such an address twice. The same
    job counts the expanded bin rows and label bytes; the rules are
    broadcast only when that measured size is below ``broadcast_limit`` and
    ``allow_broadcast`` is set. Otherwise lookups shuffle both sides on the
    bin and the rules stay distributed.
    """
    if not MIN_SHIFT <= shift <= 32:
        raise ValueError(f"shift must be between {MIN_SHIFT} and 32 so the bins stay bounded")
    expanded = expand_to_bins(rules.select("start_ip", "end_ip", "province"), shift)
    binned = expanded.repartition("bin").dropDuplicates(["bin", "start_ip", "end_ip", "province"])
    ensure_checkpoint_dir(rules.sparkSession)
    checked = binned.withColumn("overlaps", overlap_flags(binned)).checkpoint()
    stats = (
        checked.agg(
            F.count(F.lit(1)).alias("bin_rows"),
            F.count_if("overlaps").alias("overlaps"),
            F.coalesce(F.sum(F.octet_length("province")), F.lit(0)).alias("label_bytes"),
        )
        .first()
    )
    if stats["overlaps"]:
        raise OverlappingRulesError(
            f"{stats['overlaps']} rule rows overlap another rule; fix the rule set first"
        )
    estimated = int(stats["bin_rows"]) * _BIN_ROW_BYTES + int(stats["label_bytes"])
    broadcast = allow_broadcast and estimated <= broadcast_limit
    return RangeIndex(
        bins=checked.select(
            F.col("bin").alias("_r_bin"),
            F.col("start_ip").alias("_r_start"),
            F.col("end_ip").alias("_r_end"),
            F.col("province").alias("_r_label"),
        ),
        shift=shift,
        broadcast=broadcast,
        bin_rows=int(stats["bin_rows"]),
        estimated_bytes=estimated,
    )


def lookup_ranges(
    frame: DataFrame,
    number: str,
    index: RangeIndex,
    label: str = "province",
    default: str | None = MISS_LABEL,
    keep_bounds: bool = False,
    spread: int = 1,
) -> DataFrame:
    """Left-join each row of ``frame`` to the rule covering ``frame[number]``.

    Every input row gives exactly one output row. ``label`` is the rule's
    label, or ``default`` when no rule covers the number or it is NULL.
    With ``keep_bounds`` the matched rule's ``start_ip`` and ``end_ip`` are
    kept too (NULL on a miss). Where the rules are not broadcast, ``spread``
    deals the rows of each bin, by a hash of all columns, to that many tasks with a copy
    of its rules each, and rows without a number to many more.
    """
    bins = F.broadcast(index.bins) if index.broadcast else index.bins.hint("shuffle_merge")
    probe = frame.withColumn("_r_probe", F.shiftright(F.col(number), index.shift))
    if spread > 1 and not index.broadcast:
        # A bin is told apart from its copies by the remainder; rows without a number get negative keys that no rule has.
        dealt = F.xxhash64(*frame.columns)
        copies = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
        bins = index.bins.withColumn("_r_copy", copies).withColumn("_r_bin", F.expr(f"_r_bin * {spread} + _r_copy"))
        bins = bins.drop("_r_copy").hint("shuffle_merge")
        own = F.col("_r_probe") * spread + F.pmod(dealt, F.lit(spread))
        probe = probe.withColumn("_r_probe", F.coalesce(own, -1 - F.pmod(dealt, F.lit(1 << 20))))
    cond = (F.col("_r_probe") == F.col("_r_bin")) & F.col(number).between(
        F.col("_r_start"), F.col("_r_end")
    )
    joined = probe.join(bins, cond, "left")
    labelled = joined.withColumn(
        label, F.col("_r_label") if default is None else F.coalesce(F.col("_r_label"), F.lit(default))
    )
    if keep_bounds:
        labelled = labelled.withColumnRenamed("_r_start", "start_ip").withColumnRenamed("_r_end", "end_ip")
    return labelled.drop("_r_probe", "_r_bin", "_r_start", "_r_end", "_r_label")


def coalesce_adjacent(rules: DataFrame) -> DataFrame:
    """Merge runs of rules where each starts at the previous end + 1 with the same label.

    Expects disjoint rules. Runs are found with a gaps-and-islands pass: a
    rule starts a new run unless the rule just before it (by start) ends
    right before it and carries the identical label. The ordering window is
    partitioned by the top byte of the start address (at most 256 groups of
    the rule dimension). Only the first and last partial run of each group
    can continue across a group border, so stitching runs over at most 512
    partial runs. Output: ``start_ip, end_ip, province, rules``.
    """
    order = Window.partitionBy("_blk").orderBy("start_ip")
    staged = rules.select("start_ip", "end_ip", "province", F.shiftright("start_ip", 24).alias("_blk"))
    runs = staged.withColumn("_new", _run_starts(order).cast("int"))
    runs = runs.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    partial = runs.groupBy("_blk", "_run").agg(
        F.min("start_ip").alias("start_ip"),
        F.max("end_ip").alias("end_ip"),
        F.first("province").alias("province"),
        F.count(F.lit(1)).alias("rules"),
    )
    partial = partial.withColumn("_last", F.max("_run").over(Window.partitionBy("_blk")))
    at_edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))
    inner = partial.where(~at_edge).select("start_ip", "end_ip", "province", "rules")
    edges = partial.where(at_edge).select("start_ip", "end_ip", "province", "rules", F.lit(0).alias("_blk"))
    glob = Window.partitionBy("_blk").orderBy("start_ip")
    edges = edges.withColumn("_new", _run_starts(glob).cast("int"))
    edges = edges.withColumn("_grp", F.sum("_new").over(glob.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edges.groupBy("_grp").agg(
        F.min("start_ip").alias("start_ip"),
        F.max("end_ip").alias("end_ip"),
        F.first("province").alias("province"),
        F.sum("rules").alias("rules"),
    )
    return inner.unionByName(stitched.drop("_grp"))


def _run_starts(order) -> Column:
    """True where a rule does not continue the run of the rule before it."""
    prev_end = F.lag("end_ip").over(order)
    prev_label = F.lag("province").over(order)
    continues = (prev_end + 1 == F.col("start_ip")) & (prev_label == F.col("province"))
    return F.coalesce(~continues, F.lit(True))


def merge_ranges(ranges: DataFrame, *labels: str) -> DataFrame:
    """Join ranges of equal ``labels`` that overlap or touch into maximal ones: ``*labels, start_ip, end_ip``.

    Ranges may overlap in any way, and without labels all of them are joined.
    They are first cut at the borders of the 256 top-byte blocks and joined
    inside each block. Only runs that reach a border, at most two a block, can
    go on in the next one; these meet in a second pass.
    """
    block = F.shiftleft(F.col("_blk"), 24)
    pieces = ranges.select(
        *labels, "start_ip", "end_ip", F.explode(F.expr("sequence(start_ip >> 24, end_ip >> 24)")).alias("_blk")
    ).withColumns({"start_ip": F.greatest("start_ip", block), "end_ip": F.least("end_ip", block + 16777215)})
    runs = _joined_runs(pieces, *labels, "_blk")
    at_border = (F.col("start_ip") % 16777216 == 0) | (F.col("end_ip") % 16777216 == 16777215)
    open_runs = runs.where(at_border).withColumn("_blk", F.lit(0))
    joined = _joined_runs(open_runs, *labels, "_blk")
    return runs.where(~at_border).drop("_blk").unionByName(joined.drop("_blk"))


def _joined_runs(ranges: DataFrame, *groups: str) -> DataFrame:
    """Within each group, maximal runs of ranges that overlap or touch."""
    order = Window.partitionBy(*groups).orderBy("start_ip", "end_ip")
    reached = F.max("end_ip").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_ip") > reached + 1, F.lit(True)).cast("int")
    run = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        ranges.withColumn("_new", opens)
        .withColumn("_run", run)
        .groupBy(*groups, "_run")
        .agg(F.min("start_ip").alias("start_ip"), F.max("end_ip").alias("end_ip"))
        .drop("_run")
    )


def network_blocks(ranges: DataFrame) -> DataFrame:
    """Split disjoint ranges into the fewest aligned blocks; adds ``start_ip`` and ``prefix_length``.

    A block of a given size belongs to the result when it fits into the range
    and the aligned block of twice its size around it does not. Of all blocks
    of one size in a range, only the first and the last can be such: any other
    has neighbours on both sides, so its double fits. Each range thus gives at
    most two blocks for each of the 33 sizes. Other columns are kept.
    """
    others = [name for name in ranges.columns if name not in ("start_ip", "end_ip")]
    low, high = F.col("start_ip"), F.col("end_ip") + 1
    sized = ranges.select("*", F.explode(F.expr("sequence(0, 32)")).alias("_bits"))
    sized = sized.withColumn("_size", F.expr("shiftleft(1L, _bits)"))
    size = F.col("_size")
    first, last = F.ceil(low / size) * size, F.floor(high / size) * size - size
    candidates = sized.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("_at"))
    at, double = F.col("_at"), F.col("_at") - F.col("_at") % (size * 2)
    fits = (at >= low) & (at + size <= high)
    double_fits = (double >= low) & (double + size * 2 <= high) & (F.col("_bits") < 32)
    return candidates.where(fits & ~double_fits).select(
        *others, at.alias("start_ip"), (F.lit(32) - F.col("_bits")).alias("prefix_length")
    )
