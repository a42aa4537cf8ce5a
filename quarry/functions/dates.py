"""Date and time functions as ``Column`` builders.

Parsing never raises: text that does not fit a pattern gives NULL. Parsed
wall-clock times are returned as TIMESTAMP_NTZ, so no session time zone or
daylight-saving shift is applied.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.errors import StepError

# The compact day-and-clock text format used for normalized trip times.
COMPACT_FORMAT = "yyyyMMdd:HH:mm:ss"

# Time formats found in delivered trip text, tried in this order.
TRIP_TEXT_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy hh:mm:ss a",
    "yyyyMMdd:HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def current_date() -> Column:
    """The query's date in the session time zone; one value per query."""
    return F.current_date()


def current_timestamp() -> Column:
    """The query's start time; one value per query."""
    return F.current_timestamp()


def _digits(value: Column, size: int) -> Column:
    return F.lpad(value.cast("string"), size, "0")


# Pattern letters that a time's own parts can spell.
PARTS = {
    "yyyy": lambda c: _digits(F.year(c), 4),
    "MM": lambda c: _digits(F.month(c), 2),
    "dd": lambda c: _digits(F.day(c), 2),
    "HH": lambda c: _digits(F.hour(c), 2),
    "hh": lambda c: _digits((F.hour(c) + 11) % 12 + 1, 2),
    "mm": lambda c: _digits(F.minute(c), 2),
    "ss": lambda c: _digits(F.second(c), 2),
    "a": lambda c: F.when(F.hour(c) < 12, "AM").otherwise("PM"),
}


def date_format(col, fmt: str) -> Column:
    """Time as text. Patterns made of ``PARTS`` keep zone-free times as they are.

    Spark's own formatter first places a zone-free time in the session's zone,
    which moves times that a daylight-saving change skips. It is used only for
    other patterns.
    """
    found = [m.groups() for m in re.finditer(r"'([^']+)'|(([A-Za-z])\3*)|([^A-Za-z']+)", fmt)]
    if "''" in fmt or any(letters and letters not in PARTS for _, letters, _, _ in found):
        return F.date_format(_c(col), fmt)
    return F.concat(*(PARTS[letters](_c(col)) if letters else F.lit(quoted or plain) for quoted, letters, _, plain in found))


def to_date(col, fmt: str, strict: bool = False) -> Column:
    """Date from text that fits ``fmt`` as a whole; NULL otherwise (or an error when strict)."""
    if not fmt:
        raise StepError("datetime_functions", "format", "to_date needs a pattern")
    return F.to_date(_c(col), fmt) if strict else F.try_to_date(_c(col), fmt)


def year(col) -> Column:
    return F.year(_c(col))


def month(col) -> Column:
    return F.month(_c(col))


def add_days(col, days: int) -> Column:
    return F.date_add(_c(col), days)


def subtract_days(col, days: int) -> Column:
    return F.date_sub(_c(col), days)


def diff_days(start, end) -> Column:
    """End minus start in calendar days; negative when end is earlier."""
    return F.datediff(_c(end), _c(start))


def hour_start(col) -> Column:
    """The whole hour at or before a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def loose_shape(fmt: str) -> str:
    """A regular expression every text fitting datetime pattern ``fmt`` also matches.

    Pattern letters become runs of digits (or of letters, for text fields
    such as ``a`` or ``MMM``), quoted and other characters stay literal. The
    shape is deliberately looser than the pattern; it only spares the
    datetime parser texts that cannot fit.
    """
    out, i = ["^[+-]?"], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "'":
            end = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1 : end]) if end > i + 1 else "'")
            i = end + 1
            continue
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        if ch.isalpha():
            textual = ch in "aEG" or (ch in "ML" and j - i >= 3)
            piece = "[A-Za-z.]+" if textual else "[0-9]+"
            if out[-1] != piece:  # adjacent digit fields form one run
                out.append(piece)
        else:
            out.append(re.escape(fmt[i:j]))
        i = j
    out.append("$")
    return "".join(out)


def parse_timestamp(col, fmt: str) -> Column:
    """TIMESTAMP_NTZ from text fitting ``fmt`` as a whole, else NULL.

    A cheap shape test skips texts that cannot fit; the lenient parse then
    decides whether the text fits, and only then is the exact zone-free
    parse evaluated, so invalid text can never raise.
    """
    text = _c(col)
    fits = text.rlike(loose_shape(fmt)) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(fits, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_timestamp_any(col, formats: Sequence[str] = TRIP_TEXT_FORMATS, trim: bool = True) -> Column:
    """First format (in order) that the whole, optionally trimmed, text fits."""
    text = F.trim(_c(col)) if trim else _c(col)
    return F.coalesce(*[parse_timestamp(text, f) for f in formats])


def normalize_timestamp_text(
    col, formats: Sequence[str] = TRIP_TEXT_FORMATS, out_format: str = COMPACT_FORMAT
) -> Column:
    """Rewrite time text given in any of ``formats`` as ``out_format``; NULL if none fits."""
    return date_format(parse_timestamp_any(col, formats), out_format)


OPERATIONS = {
    "current_date": lambda op: current_date(),
    "current_timestamp": lambda op: current_timestamp(),
    "date_format": lambda op: date_format(op["column"], op["format"]),
    "to_date": lambda op: to_date(op["column"], op.get("format"), op.get("strict", False)),
    "year": lambda op: year(op["column"]),
    "month": lambda op: month(op["column"]),
    "add_days": lambda op: add_days(op["column"], int(op["days"])),
    "subtract_days": lambda op: subtract_days(op["column"], int(op["days"])),
    "datediff": lambda op: diff_days(op["start"], op["end"]),
    "normalize_timestamp": lambda op: normalize_timestamp_text(
        op["column"], op.get("formats", TRIP_TEXT_FORMATS), op.get("format", COMPACT_FORMAT)
    ),
}


def datetime_steps(df, operations):
    """Apply date operations in order; each may read earlier results.

    Each operation is ``{"operation": name, "output": column, ...}``.
    """
    for op in operations:
        name = op.get("operation")
        if name not in OPERATIONS:
            raise StepError("datetime_functions", "operation", f"unknown operation {name!r}")
        if not op.get("output"):
            raise StepError("datetime_functions", "output", f"{name} needs an output column")
        try:
            df = df.withColumn(op["output"], OPERATIONS[name](op))
        except KeyError as exc:
            raise StepError("datetime_functions", name, f"missing argument {exc}") from exc
    return df
