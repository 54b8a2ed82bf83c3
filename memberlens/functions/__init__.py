"""Column-level functions: date parsing and arithmetic, dictionary lookups."""

from memberlens.functions.dates import (
    days_between,
    epoch_micros,
    parse_date_text,
    parse_datetime,
    year_month,
)
from memberlens.functions.translate import (
    Dictionary,
    load_dictionary,
    load_dictionary_json,
    translate_columns,
    translate_values,
)

__all__ = [
    "Dictionary",
    "days_between",
    "epoch_micros",
    "load_dictionary",
    "load_dictionary_json",
    "parse_date_text",
    "parse_datetime",
    "translate_columns",
    "translate_values",
    "year_month",
]
