"""Partition a large table into blocks, one per task, so that several steps can run without another shuffle.

Joining a large dimension normally shuffles the wide rows by join key, once per dimension role. Here they are
shuffled once, by block, and each dimension row is replicated to the blocks that reference it. A block receives each
key once regardless of its frequency, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import bits
from tallyhouse.functions.reshape import explode_range
from tallyhouse.operators.materialize import SizedFrame

BLOCK_COL = "_block"
BLOCK_SET_COL = "_used_in"

# Above this many blocks, a bitmap takes more space than a list of the few blocks that reference a key.
MAX_BITMAP_BLOCKS = 512


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition ``df`` into one partition per block."""
    return df.repartitionById(num_blocks, F.col(BLOCK_COL))


def collect_block_set(num_blocks: int) -> Column:
    """Aggregate the set of blocks that contain a group's rows, for :func:`replicate_to_blocks`.

    A bitmap (see :mod:`bits`) needs only one entry per key in each task, whereas ``collect_set`` makes the task
    sort all of its input rows.
    """
    if num_blocks > MAX_BITMAP_BLOCKS:
        return F.collect_set(BLOCK_COL).alias(BLOCK_SET_COL)
    word_index = bits.word_index(BLOCK_COL)
    mask = bits.bit_mask(BLOCK_COL)
    words = (
        F.bit_or(F.when(word_index == i, mask).otherwise(0))
        for i in range(math.ceil(num_blocks / 64))
    )
    return F.array(*words).alias(BLOCK_SET_COL)


def replicate_to_blocks(table: SizedFrame, num_blocks: int) -> SizedFrame:
    """Replicate each row to its blocks from :func:`collect_block_set`, for a co-partitioned ``lookup``."""
    if num_blocks > MAX_BITMAP_BLOCKS:
        replicated = table.frame.withColumn(BLOCK_COL, F.explode(BLOCK_SET_COL))
    else:
        words = table.frame.select(
            "*", F.posexplode(BLOCK_SET_COL).alias("_word", "_bits")
        ).filter("_bits <> 0")
        set_bits = words.withColumn("_bit", explode_range(0, 63)).filter(
            "bit_get(_bits, _bit) = 1"
        )
        replicated = set_bits.withColumn(BLOCK_COL, F.expr("64 * _word + _bit")).drop(
            "_word", "_bits", "_bit"
        )
    return replace(
        table, frame=repartition_by_block(replicated.drop(BLOCK_SET_COL), num_blocks)
    )


def has_block_column(df: DataFrame) -> bool:
    """Return whether ``df`` has the block ID column."""
    return BLOCK_COL in df.columns
