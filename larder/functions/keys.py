"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so that NULL and the empty string differ.
NULL_PART = "_dbt_utils_surrogate_key_null_"
PART_SEPARATOR = "-"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'.

    Each NULL part is written as ``NULL_PART``. Parts must already be text in
    the form the key should hash; use ``key_timestamp_text`` for instants.
    """
    texts = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws(PART_SEPARATOR, *texts))


def key_timestamp_text(ts: Column | str) -> Column:
    """Render a UTC instant as 'YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00'.

    The fraction is omitted when zero, written with three digits when it is
    whole milliseconds and with six otherwise. Needs a UTC session zone.
    """
    t = _as_column(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    millis_text = F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")
    micros_text = F.lpad(micros.cast("string"), 6, "0")
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), millis_text))
        .otherwise(F.concat(F.lit("."), micros_text))
    )
    return F.when(
        t.isNotNull(),
        F.concat(F.date_format(t, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00")),
    )
