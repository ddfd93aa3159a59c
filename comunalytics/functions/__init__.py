"""Column helpers. Every helper returns a native Spark Column expression."""

from comunalytics.functions.text import (
    clean_name,
    fold_key,
    is_year_cell,
    parse_measure,
    strip_accents,
    strip_ws,
    year_of_cell,
)
from comunalytics.functions.geo import haversine_km
from comunalytics.functions.hashing import md5_slot
from comunalytics.functions.time import parse_reading_time
