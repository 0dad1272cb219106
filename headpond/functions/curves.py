"""A global Hilbert curve index as a SQL expression. Sorting by it preserves spatial locality."""

from __future__ import annotations

from itertools import product

from headpond.functions.sql import let

# The finest cells are about two metres wide.
HILBERT_LEVELS = 24
MAX_LEVELS_PER_STRIDE = 3


def _quadrant_transition(
    is_swapped: int, is_flipped: int, x_bit: int, y_bit: int
) -> int:
    """Given the parent's orientation, return a quadrant's Hilbert index (high 2 bits) and orientation (low 2 bits)."""
    rx, ry = (
        bit ^ is_flipped for bit in ((y_bit, x_bit) if is_swapped else (x_bit, y_bit))
    )
    return (3 * rx ^ ry) << 2 | (is_swapped ^ 1 - ry) << 1 | is_flipped ^ rx * (1 - ry)


def _multi_level_transition(
    orientation: int, column: int, row: int, levels: int
) -> int:
    """Apply :func:`_quadrant_transition` over several levels and return the cell's packed index and orientation."""
    state = orientation
    for level in reversed(range(levels)):
        state = 16 * (state // 4) + _quadrant_transition(
            state >> 1 & 1, state & 1, column >> level & 1, row >> level & 1
        )
    return state


def hilbert_key(x: str, y: str, levels: int = HILBERT_LEVELS) -> str:
    """Return the Hilbert index of the finest-level square cell containing a longitude and latitude."""
    stride = max(
        size for size in range(1, MAX_LEVELS_PER_STRIDE + 1) if levels % size == 0
    )
    grid_size = 2**stride
    transitions = f"array({', '.join(str(_multi_level_transition(*cell, stride)) for cell in product(range(4), range(grid_size), range(grid_size)))})"
    column, row = (
        f"least({2**levels - 1}, floor(({coord} + 180) / 360D * {2**levels}))"
        for coord in (x, y)
    )
    x_bits, y_bits = (
        f"(shiftright(cell.{axis}, level) & {grid_size - 1})" for axis in "xy"
    )
    lookup_index = (
        f"int({grid_size**2} * (walk & 3) + {grid_size} * {x_bits} + {y_bits})"
    )
    key_expr = f"""aggregate(sequence({levels - stride}, 0, -{stride}), 0L,
        (walk, level) -> {4 * grid_size**2} * (walk div 4) + {transitions}[{lookup_index}]) div 4"""
    return let("cell", f"named_struct('x', {column}, 'y', {row})", key_expr)
