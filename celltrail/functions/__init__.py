"""Column expressions: geography, clock arithmetic, rounding and text codecs."""

from celltrail.functions.geo import distance_m, distance_m_raw
from celltrail.functions.clock import (
    local_time,
    time_of_day,
    hour_slot,
    in_service_hours,
    is_deep_night,
    place_type,
    parse_stamp,
    format_stamp,
    epoch_bounds_of_day,
)
from celltrail.functions.rounding import (
    speed_units,
    speed,
    damped_speed,
    div_half_even,
    units_to_double,
    to_units,
    congestion_level,
)
from celltrail.functions.codecs import (
    plain_number,
    four_decimals,
    pack_coord,
    unpack_coord,
    pack_stations,
    unpack_stations,
)

__all__ = [
    "distance_m",
    "distance_m_raw",
    "local_time",
    "time_of_day",
    "hour_slot",
    "in_service_hours",
    "is_deep_night",
    "place_type",
    "parse_stamp",
    "format_stamp",
    "epoch_bounds_of_day",
    "speed_units",
    "speed",
    "damped_speed",
    "div_half_even",
    "units_to_double",
    "to_units",
    "congestion_level",
    "plain_number",
    "four_decimals",
    "pack_coord",
    "unpack_coord",
    "pack_stations",
    "unpack_stations",
]
