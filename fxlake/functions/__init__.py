"""Column expressions built only from built-in Spark functions."""

from fxlake.functions.dates import (
    imm_code,
    imm_date,
    next_imm_date,
    parse_sheet_date,
    third_wednesday,
    utc_date,
    utc_hour_start,
)
from fxlake.functions.measures import (
    annualized_carry,
    forward_rate,
    nan_to_null,
    return_columns,
    unit_per_usd,
)

__all__ = [
    "annualized_carry",
    "forward_rate",
    "imm_code",
    "imm_date",
    "nan_to_null",
    "next_imm_date",
    "parse_sheet_date",
    "return_columns",
    "third_wednesday",
    "unit_per_usd",
    "utc_date",
    "utc_hour_start",
]
