"""Deterministic aggregates and numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COARSE_SCALE = f"{2**16}D"
_FINE_SCALE = f"{2**32}D"
# Aggregate checksum for detecting changes to a table's content. Assumes no duplicate rows.
CONTENT_HASH = "bit_xor(xxhash64(to_json(struct(*))))"


def stable_parts(value: str) -> tuple[str, str]:
    """Build SQL that splits a value into the coarse and fine integer components used by `stable_sum`."""
    scaled = f"({value}) * {_COARSE_SCALE}"
    return f"rint({scaled})", f"rint(({scaled} - rint({scaled})) * {_FINE_SCALE})"


def sum_of_parts(coarse: str, fine: str) -> str:
    """Build SQL that sums values from their `stable_parts` components or partial sums of those components."""
    return f"(sum({coarse}) + sum({fine}) / {_FINE_SCALE}) / {_COARSE_SCALE}"


def _stable_sum(value: str) -> str:
    return sum_of_parts(*stable_parts(value))


def stable_sum(value: str) -> Column:
    """Compute a sum that is bitwise reproducible regardless of row order or partitioning.

    Each value is split into coarse and fine integer components, accurate to 2e-15. Doubles add these
    exactly while the total stays under about 1e11; beyond that, this behaves like an ordinary sum. Model
    inputs are summed this way because a one-bit difference can move a row across a tree split.
    """
    return F.expr(_stable_sum(value))


def stable_mean(value: str) -> Column:
    """Compute the mean of the non-null values, with the same reproducibility as `stable_sum`."""
    return F.expr(f"try_divide({_stable_sum(value)}, count({value}))")


def recency_weight(period: str, latest_period: str, half_life: float | None) -> Column:
    """Return a weight of 1 at ``latest_period``, halving every ``half_life`` periods back (always 1 if None)."""
    if half_life is None:
        return F.lit(1.0)
    return F.expr(f"pow(0.5D, ({latest_period} - {period}) / {half_life}D)")


def count_at_most(sorted_array: str, value: str, max_size: int) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(max_size.bit_length())))
    return F.expr(
        f"aggregate(array({steps}), 0, "
        f"(found, step) -> if(try_element_at({sorted_array}, found + step) <= {value}, found + step, found))"
    )
