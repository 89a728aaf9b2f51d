"""Formatting and arithmetic for ``timestamp_ntz`` values.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime

DURATION_PATTERN = r"^P(?=[0-9T])(?:(\d{1,9})D)?(?:T(?=\d)(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
# Seconds per day, hour, minute and second, in the order of the capture groups above.
DURATION_UNITS = (86_400, 3_600, 60, 1)


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive UTC datetime as a SQL literal."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'"


def second_text(time: str) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncating rather than rounding fractional seconds."""
    return f"substring_index(CAST({time} AS STRING), '.', 1)"


def iso_text(time: str) -> str:
    """Format as ``yyyy-MM-ddTHH:mm:ss.ffffff``, omitting fractional seconds if they are zero."""
    text = f"replace(CAST({time} AS STRING), ' ', 'T')"
    return (
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )


def run_id(time: str) -> str:
    """Format an ingestion run's start time as its run ID, ``yyyyMMdd_HHmmss``."""
    return f"translate({second_text(time)}, ' -:', '_')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds with microsecond precision."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE)"


def hours_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional hours."""
    return f"({seconds_between(start, end)} / 3600)"


def time_bucket_start(time: str, hours: int) -> str:
    """Floor a timestamp to the start of its ``hours``-hour bucket, aligned to midnight."""
    midnight = f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ)"
    return f"({midnight} + make_dt_interval(0, hour({time}) - hour({time}) % {hours}))"


def duration_seconds(text: str) -> str:
    """Convert an ISO 8601 duration (days, hours, minutes, seconds) to seconds; NULL otherwise."""
    total_seconds = " + ".join(
        f"CAST(concat('0', regexp_extract({text}, r'{DURATION_PATTERN}', {group})) AS BIGINT)"
        f" * {unit_seconds}"
        for group, unit_seconds in enumerate(DURATION_UNITS, start=1)
    )
    return f"CASE WHEN {text} RLIKE r'{DURATION_PATTERN}' THEN {total_seconds} END"
