"""Column expressions: all built-in Spark functions, so they stay inside codegen."""

from nowcast.functions.weather import (
    calendar_columns,
    condition_label,
    dew_point,
    facet_columns,
    nan_to_null,
    parse_iso_time,
    trim_unicode,
    weather_id_to_code,
)
