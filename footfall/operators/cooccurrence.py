"""Exact co-occurrence counts of items within groups, such as products within sessions.

Pair generation is quadratic in group size, and one bot or shared session id can cover the whole
catalogue. Normal groups are paired within a single array. The widest groups are never exploded
into all their pairs: each item stores a list of the ones it belongs to, and the groups that two
items share are the intersection of their lists.

Pairs that co-occur only in the widest groups are found by prefix filtering (Chaudhuri, Ganti and
Kaushik, 2006). Two items that share ``m`` groups still co-occur in the last of them after the
first ``m - 1`` entries of each list are skipped, and the pair is emitted for that group only.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    ifnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.operators.ranking import top_ranked
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import stage, stage_with_metrics

# Groups with more items than this are wide. Any pair generation for them uses tiles of this size.
TILE_SIZE = 256

# Maximum number of groups in an item's list. Any further wide groups are paired like normal ones.
MAX_LIST_SIZE = 1024


def frequent_pairs(
    members: DataFrame,
    min_groups: int,
    tile: int = TILE_SIZE,
    listed: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return item pairs ``a < b`` whose shared group count ``together`` is at least ``min_groups``.

    ``members`` holds distinct rows of ``group`` and ``item``. It is read several times and
    should be staged.
    """
    frequent_items = members.groupBy("item").count().filter(col("count") >= min_groups)
    # Numeric ids are cheaper to pair and shuffle than names; staging keeps them stable.
    item_ids = stage(
        frequent_items.select("item", monotonically_increasing_id().alias("number"))
    )
    encoded = join_lookup(members, item_ids, ["item"]).select(
        "group", col("number").alias("item")
    )
    groups = _Groups(stage(encoded), min_groups, tile, listed)
    pairs = _count_pairs(groups.meetings)
    if groups.widest:
        total_count = col("together") + zeroifnull(array_size("shared"))
        pairs = groups.with_shared(pairs).withColumn("together", total_count)
    pairs = pairs.filter(col("together") >= min_groups)
    for side in "ab":
        pairs = join_lookup(pairs, item_ids.toDF(f"item_{side}", side), [side])
    return pairs.select(*_canonical_pair(col("item_a"), col("item_b")), "together")


def find_frequent_itemsets(
    members: DataFrame,
    min_groups: int,
    tile: int = TILE_SIZE,
    listed: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Return all itemsets, as sorted ``items`` arrays, found in at least ``min_groups`` ``groups``.

    Itemsets grow by one item per level. A set of ``k + 1`` items is a frequent pair of two
    ``k``-itemsets that differ only in their last item, so each level is a frequent pair search.
    """
    occurrences = members.select(
        col("group").alias("holder"), array("item").alias("item")
    )
    levels = []
    while True:
        counts = occurrences.groupBy("item").agg(count("*").alias("groups"))
        frequent, metrics = stage_with_metrics(
            counts.filter(col("groups") >= min_groups), sets=count("*")
        )
        levels.append(frequent)
        size = len(levels)
        if metrics["sets"] <= size:
            return reduce(DataFrame.union, levels).withColumnRenamed("item", "items")
        prefix_key = struct("holder", F.slice("item", 1, size - 1).alias("stem"))
        members = join_lookup(occurrences, frequent, ["item"], "semi").select(
            prefix_key.alias("group"), "item"
        )
        cooccurrences = _Groups(stage(members), min_groups, tile, listed).all_meetings()
        occurrences = cooccurrences.select(
            "group.holder", array_union("a", "b").alias("item")
        )


class _Groups:
    """Holds the ``widest`` groups, if any, and co-occurrence rows (``meetings``) for the rest."""

    def __init__(self, members: DataFrame, min_groups: int, tile: int, listed: int):
        widths = members.groupBy("group").agg(count("*").alias("width"))
        wide_groups, metrics = stage_with_metrics(
            widths.filter(col("width") > tile), groups=count("*")
        )
        wide_groups = wide_groups.withColumn("tiles", ceil(col("width") / tile))
        self.widest, self._min_groups = None, min_groups
        if metrics["groups"]:
            self.widest = stage(
                top_ranked(wide_groups, [desc("width"), "group"], listed)
            )
            ranks = sort_array(collect_list("rank")).alias("ranks")
            self._lists = stage(
                join_lookup(members, self.widest, ["group"]).groupBy("item").agg(ranks)
            )
            members = join_lookup(members, self.widest, ["group"], "anti")
        needs_tiling = metrics["groups"] > listed
        pairs = _generate_pairs(
            join_lookup(members, wide_groups, ["group"], "left")
            if needs_tiling
            else members
        )
        self.meetings = pairs.select(
            "group", *_canonical_pair(col("one"), col("other"))
        )

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add pairs frequent in the widest groups alone, then attach ``shared`` group ranks."""
        combined = pairs.union(
            self._frequent_in_widest().withColumn("together", lit(0))
        )
        pairs = combined.groupBy("a", "b").agg(F.sum("together").alias("together"))
        for side in "ab":
            pairs = join_lookup(
                pairs, self._lists.toDF(side, f"ranks_{side}"), [side], "left"
            )
        return pairs.withColumn("shared", array_intersect("ranks_a", "ranks_b"))

    def all_meetings(self) -> DataFrame:
        """Return ``(group, a, b)`` co-occurrences, guaranteed complete only for frequent pairs."""
        if not self.widest:
            return self.meetings
        pairs = self.with_shared(_count_pairs(self.meetings))
        frequent = pairs.filter(col("together") + F.size("shared") >= self._min_groups)
        ranks = frequent.select("a", "b", explode("shared").alias("rank"))
        return self.meetings.union(
            join_lookup(ranks, self.widest, ["rank"]).select("group", "a", "b")
        )

    def _frequent_in_widest(self) -> DataFrame:
        candidate_group = explode(
            F.slice("ranks", self._min_groups, F.size("ranks"))
        ).alias("group")
        candidates = self._lists.select(
            struct("item", "ranks").alias("item"), candidate_group
        )
        tile_counts = self.widest.select(col("rank").alias("group"), "tiles")
        threshold_group = get(
            array_intersect("one.ranks", "other.ranks"), self._min_groups - 1
        )
        pairs = _generate_pairs(join_lookup(candidates, tile_counts, ["group"])).filter(
            threshold_group == col("group")
        )
        return pairs.select(*_canonical_pair(col("one.item"), col("other.item")))


def _generate_pairs(members: DataFrame) -> DataFrame:
    """Emit each unordered pair ``(one, other)`` once per group, splitting by ``tiles`` if set."""
    num_tiles = ifnull("tiles", lit(1)) if "tiles" in members.columns else lit(1)
    tile_items = members.groupBy(
        "group",
        num_tiles.alias("tiles"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
    ).agg(collect_list("item").alias("items"))
    following_items = F.slice("items", col("place") + 2, F.size("items"))
    intra_tile = tile_items.select(
        "group", "items", posexplode("items").alias("place", "one")
    )
    intra_tile = intra_tile.select(
        "group", "one", explode(following_items).alias("other")
    )
    if "tiles" not in members.columns:
        return intra_tile
    preceding_tiles = when(col("tile") > 0, sequence(lit(0), col("tile") - 1))
    replicated = tile_items.select("group", explode(preceding_tiles), "items").toDF(
        "group", "tile", "more"
    )
    cross_tile = join_lookup(replicated, tile_items, ["group", "tile"]).withColumn(
        "one", explode("items")
    )
    return intra_tile.union(cross_tile.select("group", "one", explode("more")))


def _count_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("a", "b").agg(count("*").alias("together"))


def _canonical_pair(left: Column, right: Column) -> tuple[Column, Column]:
    return least(left, right).alias("a"), greatest(left, right).alias("b")
