"""Parse season labels, game IDs and dates from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?\z"
# A single set lookup is faster than extracting and comparing each digit.
_TWO_DIGITS = ", ".join(f"'{number:02d}'" for number in range(100))


def period_from_label(label: str) -> Column:
    """Parse the end year of a label like ``2024-25`` as 2000 plus its two-digit suffix, or null if it has none."""
    suffix = f"substr({label}, -2)"
    return F.expr(
        f"CASE WHEN {suffix} IN ({_TWO_DIGITS}) THEN 2000 + try_cast({suffix} AS INT) END"
    )


def id_digits(game_id: str, position: int, length: int = 1) -> Column:
    """Extract a substring of a game ID zero-padded to ten characters. Longer IDs are not truncated."""
    return F.expr(
        f"substr(lpad({game_id}, greatest(length({game_id}), 10), '0'), {position}, {length})"
    )


def id_type_digit(game_id: str) -> Column:
    """Extract the game type digit from a game ID: regular season (2), playoffs (4) or play-in (5)."""
    return id_digits(game_id, 3)


def parse_event_time(text: str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SS`` as ``TIMESTAMP_NTZ``; return null for anything else."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_EVENT_TIME}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def year_prefix(text: str) -> Column:
    """Extract the leading four-digit year (``2014.0`` gives 2014), or null if there is none."""
    return F.expr(f"try_cast(regexp_extract({text}, '^[0-9]{{4}}', 0) AS INT)")
