"""A table of weights by 64-bit hash, of any size, for use inside tasks.

The most used entries, up to a fixed number, are broadcast as sorted arrays and found by binary
search. If the table has more, tasks list the keys that they could not find, and a join with the
rest of the table adds those weights. A bitmap of fixed size spares that join most keys that the
table does not have at all. The size of the broadcast changes the plan, never a result.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    zeroifnull,
)

from footfall.llm.arrays import to_list_array
from footfall.llm.chunks import release_unused_memory
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import release, stage, stage_with_metrics

# An entry takes eight bytes for its key and for each of its values.
MAX_BROADCAST_ENTRIES = 2_000_000
BITMAP_WORDS = 1 << 20

# The columns that :meth:`HashArrays.totals` makes.
TOTALS_SCHEMA = "total double, found long, missing array<long>"


@dataclass(frozen=True)
class HashArrays:
    """What tasks see: ascending keys with their values, and a bit for each key of the rest."""

    columns: Broadcast
    rest_bitmap: Broadcast

    def find(
        self, keys: np.ndarray, value: str = "weight"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is in the arrays, and its ``value`` there, or else 0."""
        stored = self.columns.value["key"]
        if not len(stored):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        # Searching in ascending order stays in the processor's cache.
        order = np.argsort(keys)
        places = np.empty(len(keys), np.int64)
        places[order] = np.searchsorted(stored, keys[order]).clip(max=len(stored) - 1)
        found = stored[places] == keys
        return found, np.where(found, self.columns.value[value][places], 0.0)

    def totals(
        self, keys: np.ndarray, items: np.ndarray, owners: np.ndarray, rows: int
    ) -> dict:
        """The :data:`TOTALS` of ``rows`` rows.

        ``keys`` has a line of keys for each distinct item. Every occurrence of an item has its
        line in ``items`` and its row in ``owners``, which ascend.
        """

        def by_row(of_key: np.ndarray) -> np.ndarray:
            return np.bincount(owners, of_key.sum(axis=1)[items], rows).astype(
                of_key.sum().dtype
            )

        found, weights = (part.reshape(keys.shape) for part in self.find(keys.ravel()))
        bitmap = self.rest_bitmap.value
        missing = ~found & (bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63) & 1 == 1)
        unsettled = items[missing.any(axis=1)[items]]
        return {
            "total": by_row(weights),
            "found": by_row(found),
            "missing": to_list_array(
                keys[unsettled][missing[unsettled]], by_row(missing)
            ),
        }


@dataclass(frozen=True)
class WeightTable:
    """The broadcast ``arrays`` and the ``rest`` of the table, if there is any."""

    arrays: HashArrays
    rest: DataFrame | None

    @classmethod
    def of(
        cls, entries: DataFrame, most_broadcast: int = MAX_BROADCAST_ENTRIES
    ) -> "WeightTable":
        """From rows of a unique ``key``, its positive ``uses``, its ``weight`` and other values."""
        graded = entries.withColumn("uses", floor(4 * log2("uses")))
        staged, size = stage_with_metrics(graded, entries=count("*"))
        whole = size["entries"] <= most_broadcast
        frequent = lit(True)
        if not whole:
            grades, counts = zip(
                *sorted(staged.groupBy("uses").count().collect(), reverse=True)
            )
            fitting = sum(total <= most_broadcast for total in accumulate(counts))
            frequent = col("uses") > grades[fitting]
        broadcast = entries.sparkSession.sparkContext.broadcast
        columns = broadcast(
            _collect_sorted_columns(staged.filter(frequent).drop("uses"))
        )
        release_unused_memory()
        if whole:
            release(staged)
            return cls(HashArrays(columns, broadcast(np.zeros(1, np.int64))), None)
        rest = staged.filter(~frequent).select("key", "weight")
        return cls(HashArrays(columns, broadcast(_build_bitmap(rest))), rest)

    def complete(self, rows: DataFrame) -> DataFrame:
        """Add the rest of the table to the ``total`` and ``found`` of rows with :data:`TOTALS`."""
        if self.rest is None:
            return rows.drop("missing")
        # Staging pins the numbers down.
        numbered = stage(rows.withColumn("row_no", monotonically_increasing_id()))
        wanted = numbered.select("row_no", explode("missing").alias("key"))
        extra = join_lookup(wanted, self.rest, ["key"]).groupBy("row_no")
        extra = extra.agg(
            F.sum("weight").alias("more_total"), count("*").alias("more_found")
        )
        sums = {
            name: col(name) + zeroifnull(f"more_{name}") for name in ("total", "found")
        }
        joined = numbered.join(extra, "row_no", "left").withColumns(sums)
        return joined.drop("row_no", "missing", "more_total", "more_found")


def _collect_sorted_columns(entries: DataFrame) -> dict[str, np.ndarray]:
    table = entries.toArrow().sort_by("key")
    return {name: table[name].to_numpy() for name in table.column_names}


def _build_bitmap(entries: DataFrame) -> np.ndarray:
    """A bit for the lowest bits of each ``key``."""
    word = pmod(shiftright("key", 6), lit(BITMAP_WORDS)).alias("word")
    bits = bit_or(expr("shiftleft(1L, int(key & 63))")).alias("bits")
    used = entries.groupBy(word).agg(bits).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[used["word"].to_numpy()] = used["bits"].to_numpy()
    return bitmap
