"""Column expressions over the feed's raw text."""

from reelcat.functions.columns import (
    flag_to_boolean,
    has_prefix,
    is_number,
    is_whole_number,
    list_contains,
    none_key,
    null_token,
    slice_split,
    split_list,
    strip_split,
    to_double,
    to_int,
)

__all__ = [
    "flag_to_boolean", "has_prefix", "is_number", "is_whole_number", "list_contains", "none_key",
    "null_token", "slice_split", "split_list", "strip_split", "to_double", "to_int",
]
