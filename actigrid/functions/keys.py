"""Session keys parsed out of observation names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_token(tok) -> Column:
    """A trimmed token read as a base-10 integer; NULL when absent or not all digits."""
    t = F.trim(_col(tok))
    return F.when(t.rlike(r"^[0-9]{1,18}$"), t.cast("bigint"))


def session_id_token(observation, index: int) -> Column:
    """The ``index``-th (1-based) token of an observation split on every '_' or '-'."""
    parts = F.split(F.trim(_col(observation)), "[_-]")
    return F.get(parts, index - 1)


def observation_keys(observation) -> tuple[Column, Column]:
    """(id, do): second and third '_'/'-' token of an observation name as integers."""
    return (
        integer_token(session_id_token(observation, 2)),
        integer_token(session_id_token(observation, 3)),
    )


def is_copy_observation(observation) -> Column:
    """True when the observation name contains 'copy' in any case; NULL for a NULL name."""
    return F.lower(_col(observation)).contains("copy")


def participant_from_file(file_name) -> Column:
    """The five digits after 'PALS' (any case) in a device file name, as text; NULL if absent."""
    return F.nullif(F.regexp_extract(_col(file_name), r"(?i)PALS([0-9]{5})", 1), F.lit(""))
