"""Column expressions shared by the jobs."""

from streamlytics.functions.parse import (
    DECIMAL_PATTERN, INTEGER_PATTERN, field, is_decimal, is_integer, split_fields,
    strict_decimal, strict_int)
from streamlytics.functions.text import space_tokens, word_list
from streamlytics.functions.timecols import (
    cents, epoch_ms, floor_div, floor_to, ms_to_ts, utc_date, utc_date_of_ms)
