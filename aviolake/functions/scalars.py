"""Column expressions for decoding and normalising raw feed values.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation; nothing here runs Python per row.
The raw feed delivers numbers, booleans and nulls as text, mixed with junk
such as ``N/A`` or ``NaN``; these helpers turn that into typed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Text is stripped of these at both
# ends with trim() and this character set, which needs no regular expression.
_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder the feed uses for a missing country or callsign once stripped.
_NONE_TEXT = "None"

# Unix epoch as a zone-less timestamp; all time arithmetic is done against it
# so results never depend on the session time zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col_of(c), F.lit(_WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Strip Unicode white space; empty text or the literal ``None`` become null."""
    s = strip_unicode(c)
    return F.when((s == "") | (s == _NONE_TEXT), F.lit(None).cast("string")).otherwise(s)


def parse_double(c: Column | str) -> Column:
    """Text to double; unparseable text, NaN and infinities become null.

    Only decimal numbers count: the cast would also read type suffixes and
    hexadecimal text (``12d``, ``0x1p3``), so text with any letter but an
    exponent's is refused. Text that ends in a digit and has no ``x`` cannot be
    either of them, which spares nearly all values the regular expression.
    """
    text = col_of(c).cast("string")
    usual = F.substring(text, -1, 1).between("0", "9") & ~text.contains("x") & ~text.contains("X")
    d = F.when(usual | ~text.rlike("[A-DF-Za-df-z]"), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def parse_long(c: Column | str) -> Column:
    """Text to whole seconds: parsed as a number, then truncated to bigint."""
    return parse_double(c).try_cast("bigint")


def parse_int(c: Column | str) -> Column:
    return parse_double(c).try_cast("int")


def parse_flag(c: Column | str) -> Column:
    """``true``/``false`` in any letter case to boolean, anything else to null."""
    s = F.lower(col_of(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def flag_or_false(c: Column | str) -> Column:
    """True only for the text ``true`` in any letter case; everything else is false."""
    return F.coalesce(F.lower(col_of(c)) == "true", F.lit(False))


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null, as the warehouse load expects."""
    d = col_of(c).cast("double")
    return F.when(~F.isnan(d), d)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a zone-less UTC timestamp (``timestamp_ntz``)."""
    return F.timestamp_add("SECOND", col_of(seconds), F.expr(_EPOCH_NTZ))


def timestamp_to_epoch(ts: Column | str) -> Column:
    """A zone-less UTC timestamp to epoch seconds (bigint)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), col_of(ts))


def file_stamp_seconds(file_name: Column | str) -> Column:
    """Epoch seconds of the ``yyyyMMddHHmmss`` stamp after ``flights_`` in a file name."""
    stamp = F.regexp_extract(col_of(file_name), r"flights_([0-9]{14})", 1)
    ts = F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    return timestamp_to_epoch(ts)


def file_slot(file_name: Column | str) -> Column:
    """The half hour of the stamp in a file name as ``yyyyMMdd-HHmm``, or ``unstamped``."""
    seconds = file_stamp_seconds(file_name)
    half_hour = epoch_to_timestamp(seconds - F.pmod(seconds, F.lit(1800)))
    return F.coalesce(F.date_format(half_hour, "yyyyMMdd-HHmm"), F.lit("unstamped"))


def snapshot_seconds(payload_time: Column | str, file_name: Column | str) -> Column:
    """The snapshot's time: the payload's own ``time``, else the stamp in the file name."""
    return F.coalesce(col_of(payload_time).cast("bigint"), file_stamp_seconds(file_name))


def window_start(event_seconds: Column | str, width_seconds: int = 300) -> Column:
    """Start of the tumbling window holding an event time, as ``timestamp_ntz``."""
    s = col_of(event_seconds)
    return epoch_to_timestamp(s - F.pmod(s, F.lit(width_seconds)))


def matches_poll_file_name(file_name: Column | str) -> Column:
    """Whole-name, case-sensitive match of the glob ``flights_*.json``."""
    name = col_of(file_name)
    return name.startswith("flights_") & name.endswith(".json") & (F.length(name) >= len("flights_.json"))
