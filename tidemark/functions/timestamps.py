"""Strict ISO-8601 text to UTC instant.

Accepted: ``YYYY-MM-DD``, optionally ``T hh:mm:ss`` with a fraction of any length (cut, not
rounded, to microseconds), then optionally ``Z`` or ``+hh:mm`` / ``-hh:mm``.  Text without an
offset is read as UTC, so the result never depends on the session time zone.  Anything else,
including surrounding spaces, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted grammar: date, optional time with optional fraction, optional zone designator.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\z"
# The canonical form every accepted text is rewritten to before parsing.
CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def iso_instant(text: Column | str, extra_formats: tuple[str, ...] = (), zone: str = "+00:00") -> Column:
    """Parse ISO-8601 text into a timestamp (an instant), or NULL when it is not accepted.

    ``extra_formats`` are further datetime patterns without a zone (for example
    ``"MMMM d, yyyy"``), tried in order when the text is not ISO-8601; their text is read in
    ``zone`` (an offset such as ``+07:00``), again independently of the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    strict = _strict_iso(c)
    if not extra_formats:
        return strict
    zoned = F.concat(c, F.lit(" " + zone))
    return F.coalesce(strict, *[F.try_to_timestamp(zoned, F.lit(f"{fmt} XXX")) for fmt in extra_formats])


def _strict_iso(c: Column) -> Column:

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_PATTERN, i)

    time = part(3)
    zone = part(6)
    canonical = F.concat(
        part(1),
        F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.lit("."),
        F.rpad(F.substring(part(5), 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT)))
