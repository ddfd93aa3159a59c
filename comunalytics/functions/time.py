"""Reading-time parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comunalytics.functions.text import strip_ws

_EPOCH = "1970-01-01 00:00:00"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_reading_time(c) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (surrounding white space allowed) to a naive timestamp.

    Anything else, including impossible calendar dates such as 30 February,
    gives null. A cast would also take other spellings, so the shape is checked first. Only a
    text longer than a time can be one with white space around it, so only such texts are
    trimmed; trimming costs more than the cast, and every filter and column that uses the time
    parses it again. No session time zone is involved.
    """
    given = F.col(c) if isinstance(c, str) else c
    text = F.when(F.octet_length(given) > len(_EPOCH), strip_ws(given)).otherwise(given)
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def epoch_micros(c) -> Column:
    """Microseconds from the naive epoch to a naive timestamp column, free of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
