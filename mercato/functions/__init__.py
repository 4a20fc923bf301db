"""Column expressions and whole-table ranking helpers."""

from mercato.functions.columns import (
    EDGE_WHITESPACE, MONEY, WHITESPACE_CLASS, as_timestamp_ntz, as_whole_int, exact_mean,
    money, ratio, round_money, strip_ws, zero_pad,
)
from mercato.functions.ranking import dense_index, running_total_desc

__all__ = [
    "EDGE_WHITESPACE", "MONEY", "WHITESPACE_CLASS", "as_timestamp_ntz", "as_whole_int",
    "exact_mean", "money", "ratio", "round_money", "strip_ws", "zero_pad",
    "dense_index", "running_total_desc",
]
