"""Array functions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = Callable[[Column, Column], Column]

_BLOCK_SIZE = 128
_MIN_STRIDE = 16


def scan(items: Column, initial: Column, step: Step) -> Column:
    """Compute a prefix scan: the accumulator after each item, starting from ``initial``.

    Appending to an array copies it. To limit that cost for long arrays, the items are split into
    blocks: one fold computes each block's initial state, and then each block is scanned.
    """

    def get_block(index: Column) -> Column:
        return F.slice(items, index * _BLOCK_SIZE + 1, _BLOCK_SIZE)

    num_full_blocks = (F.size(items) / _BLOCK_SIZE).cast("int")
    block_indices = F.slice(F.sequence(F.lit(0), num_full_blocks), 1, num_full_blocks)
    initial_states = _scan_states(
        block_indices, initial, lambda state, i: F.aggregate(get_block(i), state, step)
    )
    return F.flatten(
        F.transform(
            initial_states,
            lambda state, i: F.slice(
                _scan_states(get_block(i), state, step), 2, _BLOCK_SIZE
            ),
        )
    )


def filter_changes(items: Column, has_changed: Step) -> Column:
    """Return the items that differ from the last retained item according to ``has_changed``.

    The first item is the initial baseline and is not returned; each later item is compared once.
    Appending to an array copies it, so indices are collected in small blocks before being
    appended to the result.
    """
    last_index = F.size(items) - 1
    stride = F.greatest(F.sqrt(F.size(items)).cast("int"), F.lit(_MIN_STRIDE))

    def append_if_changed(acc: Column, index: Column) -> Column:
        is_changed = has_changed(items[F.element_at(acc, -1)], items[index])
        return F.when(is_changed, F.concat(acc, F.array(index))).otherwise(acc)

    def append_block_changes(acc: Column, block_start: Column) -> Column:
        indices = F.sequence(block_start, F.least(block_start + stride - 1, last_index))
        block_changes = F.aggregate(
            indices, F.array(F.element_at(acc, -1)), append_if_changed
        )
        return F.concat(acc, F.slice(block_changes, 2, stride))

    block_starts = F.when(
        last_index > 0, F.sequence(F.lit(1), last_index, stride)
    ).otherwise(F.array())
    change_indices = F.slice(
        F.aggregate(block_starts, F.array(F.lit(0)), append_block_changes),
        2,
        F.size(items),
    )
    return F.transform(change_indices, lambda i: items[i])


def _scan_states(items: Column, initial: Column, step: Step) -> Column:
    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    return F.aggregate(items, F.array(initial), append_state)
