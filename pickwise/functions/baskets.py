"""Column expressions that build and take apart item baskets.

All of them are built-in Spark SQL expressions (higher-order array functions included), so
they run inside the JVM with no Python worker.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that marks an item fielded by side 2 in a match basket.
SIDE2_TAG = "*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basket(*cols) -> Column:
    """The distinct non-null values of ``cols`` as a sorted array (empty when all are null)."""
    return F.sort_array(F.array_except(F.array(*[_col(c) for c in cols]), F.array(F.lit(None))))


def side_won(winner, side: int) -> Column:
    """True when ``winner`` names ``side``, false when it names the other side, else null."""
    w = _col(winner)
    return F.when(w == side, F.lit(True)).when(w.isin(1, 2), F.lit(False))


def tag_items(items, tag: str = SIDE2_TAG) -> Column:
    """Items as decimal text with ``tag`` appended, so one id on opposite sides differs."""
    return F.transform(_col(items), lambda x: F.concat(x.cast("string"), F.lit(tag)))


# Baskets up to the first width have their combinations written out by position, which compiles to
# plain code. Up to the second, bit masks enumerate them; wider baskets grow combinations one item at a time.
PLACED_WIDTH, MASK_WIDTH = 5, 12


def _name(items) -> str:
    if not isinstance(items, str):
        raise TypeError("pass the array column by name")
    return f"`{items}`"


def _grown_combinations(arr: str, k: int) -> str:
    combos = f"transform({arr}, x -> array(x))"
    for level in range(2, k + 1):
        combos = (f"flatten(transform({combos}, c{level} -> transform("
                  f"filter({arr}, x -> x > element_at(c{level}, -1)), x -> concat(c{level}, array(x)))))")
    return combos


def _masked(arr: str, mask_filter: str) -> str:
    masks = f"filter(sequence(1, shiftleft(1, size({arr})) - 1), m -> {mask_filter})"
    return f"transform({masks}, m -> filter({arr}, (x, i) -> (shiftright(m, i) & 1) = 1))"


def _placed(arr: str, max_size: int) -> str:
    """WHEN clauses with the combinations of arrays of up to ``PLACED_WIDTH`` items."""
    def written(width: int) -> str:
        sets = (c for k in range(1, max_size + 1) for c in combinations(range(width), k))
        return ", ".join(f"array({', '.join(f'get({arr}, {i})' for i in c)})" for c in sets)

    return " ".join(f"WHEN size({arr}) = {n} THEN array({written(n)})" for n in range(1, PLACED_WIDTH + 1))


def subsets(items: str, max_size: int, max_width: int | None = None) -> Column:
    """All non-empty combinations of a sorted, distinct array column up to ``max_size`` items."""
    arr = _name(items)
    grown = "concat(" + ", ".join(_grown_combinations(arr, k) for k in range(1, max_size + 1)) + ")"
    wide = "" if max_width is not None and max_width <= MASK_WIDTH else \
        f"WHEN size({arr}) > {MASK_WIDTH} THEN {grown} "
    return F.expr(
        f"CASE WHEN size({arr}) = 0 THEN array() {_placed(arr, max_size)} {wide}"
        f"ELSE {_masked(arr, f'bit_count(m) <= {max_size}')} END"
    )


def pairs(items, a: str = "item_a", b: str = "item_b", own: bool = False) -> Column:
    """Every unordered pair of a sorted, distinct array as structs ``(a < b)``; with ``own``, also each item with itself."""
    arr = _col(items)
    found = F.flatten(
        F.transform(
            arr,
            lambda x: F.transform(
                F.filter(arr, lambda y: y >= x if own else y > x), lambda y: F.struct(x.alias(a), y.alias(b))
            ),
        )
    )
    chosen = combinations_with_replacement if own else combinations
    for n in range(PLACED_WIDTH, 0 if own else 1, -1):
        places = [F.struct(F.get(arr, F.lit(i)).alias(a), F.get(arr, F.lit(j)).alias(b)) for i, j in chosen(range(n), 2)]
        found = F.when(F.size(arr) == n, F.array(*places)).otherwise(found)
    return found


def cross_pairs(left, right, a: str = "champion_id", b: str = "opponent_id") -> Column:
    """Every (l, r) with l from ``left`` and r from ``right`` and l != r, as structs."""
    lhs, rhs = _col(left), _col(right)
    return F.flatten(
        F.transform(
            lhs,
            lambda x: F.transform(
                F.filter(rhs, lambda y: y != x), lambda y: F.struct(x.alias(a), y.alias(b))
            ),
        )
    )
