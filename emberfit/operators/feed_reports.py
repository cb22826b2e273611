"""Reports over the feeds of online runs: ``run_id, batch_no, slot, x, y, drawn_at, arrived_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count_if, expr, when

from emberfit.functions.numeric import integer_divide, seconds_between
from emberfit.operators.validation import is_usable
from emberfit.settings import BATCH_SIZE

_WORD_BITS = 64


def _count_slots(wanted: Column) -> Column:
    """Count a batch's distinct slots matching ``wanted``. A bitmap allows partial aggregation before the shuffle."""
    slot_mask = expr(f"shiftleft(1L, slot % {_WORD_BITS})")
    bitmap_words = [
        bit_or(
            when(
                wanted & (integer_divide("slot", _WORD_BITS) == word_index), slot_mask
            ).otherwise(0)
        )
        for word_index in range(-(-BATCH_SIZE // _WORD_BITS))
    ]
    return sum(map(bit_count, bitmap_words))


def feed_health(feed: DataFrame) -> DataFrame:
    """Return ``n_batches, n_complete, lost_slots, bad_slots, n_repeats, stray_rows, worst_delay_s`` per run."""
    slot_in_range = col("slot").between(0, BATCH_SIZE - 1)
    batch_stats = feed.groupBy("run_id", "batch_no").agg(
        count_if(slot_in_range).alias("delivered"),
        count_if(~slot_in_range).alias("strays"),
        _count_slots(slot_in_range).alias("arrived"),
        _count_slots(slot_in_range & is_usable()).alias("usable"),
        F.max(seconds_between("drawn_at", "arrived_at")).alias("delay_s"),
    )
    return batch_stats.groupBy("run_id").agg(
        expr("count(*) AS n_batches"),
        expr(f"count_if(usable = {BATCH_SIZE}) AS n_complete"),
        expr(f"sum({BATCH_SIZE} - arrived) AS lost_slots"),
        expr("sum(arrived - usable) AS bad_slots"),
        expr("sum(delivered - arrived) AS n_repeats"),
        expr("sum(strays) AS stray_rows"),
        expr("max(delay_s) AS worst_delay_s"),
    )
