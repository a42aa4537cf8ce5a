"""String functions as ``Column`` builders, plus ordered lists of string steps.

Every function maps NULL to NULL and runs as a built-in Catalyst expression,
so it stays inside whole-stage code generation. Positions and lengths count
Unicode characters, not bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.errors import StepError


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace(col, pattern: str, replacement: str, literal: bool = False) -> Column:
    """Replace every match of a Java regular expression (or of literal text)."""
    if literal:
        return F.replace(_c(col), F.lit(pattern), F.lit(replacement))
    return F.regexp_replace(_c(col), pattern, replacement)


def lower(col) -> Column:
    return F.lower(_c(col))


def upper(col) -> Column:
    return F.upper(_c(col))


def ltrim(col) -> Column:
    """Strip leading space characters (U+0020); tabs stay."""
    return F.ltrim(_c(col))


def rtrim(col) -> Column:
    """Strip trailing space characters (U+0020); tabs stay."""
    return F.rtrim(_c(col))


def trim(col) -> Column:
    """Strip space characters (U+0020) at both ends; tabs and inner spaces stay."""
    return F.trim(_c(col))


def substring(col, start: int, length: int) -> Column:
    """Characters from a zero-based ``start``; shorter when the text is shorter."""
    if start < 0:
        raise StepError("string_steps", "start", f"negative start {start} is not allowed")
    if length < 0:
        raise StepError("string_steps", "length", f"negative length {length} is not allowed")
    return F.substring(_c(col), start + 1, length)


def prefix(col, text: str) -> Column:
    """Literal text followed by the value; NULL stays NULL."""
    return F.concat(F.lit(text), _c(col))


def reverse(col) -> Column:
    return F.reverse(_c(col))


def translate(col, source: str, target: str) -> Column:
    """Map characters one to one; source characters without a counterpart are deleted."""
    return F.translate(_c(col), source, target)


def contains(col, text: str) -> Column:
    return _c(col).contains(text)


def startswith(col, text: str) -> Column:
    return _c(col).startswith(text)


def endswith(col, text: str) -> Column:
    return _c(col).endswith(text)


def lpad(col, length: int, pad: str) -> Column:
    """Left-pad to ``length`` characters; longer values are cut to ``length``."""
    return F.lpad(_c(col), length, pad)


def rpad(col, length: int, pad: str) -> Column:
    """Right-pad to ``length`` characters; longer values are cut to ``length``."""
    return F.rpad(_c(col), length, pad)


def regexp_extract(col, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match, or the empty string when nothing matches."""
    return F.regexp_extract(_c(col), pattern, group)


def regexp_replace(col, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regular expression; ``$1`` names a group."""
    return F.regexp_replace(_c(col), pattern, replacement)


# Step name -> builder; a step's parameters are passed as keyword arguments.
STEPS = {
    "replace": replace,
    "lower": lower,
    "upper": upper,
    "ltrim": ltrim,
    "rtrim": rtrim,
    "trim": trim,
    "substring": substring,
    "prefix": prefix,
    "concat": prefix,
    "reverse": reverse,
    "translate": translate,
    "contains": contains,
    "startswith": startswith,
    "endswith": endswith,
    "lpad": lpad,
    "rpad": rpad,
    "regexp_extract": regexp_extract,
    "regexp_replace": regexp_replace,
}


def step_column(col, step: Mapping[str, Any]) -> Column:
    """Apply one step given as ``{"op": name, **params}``."""
    params = {k: v for k, v in step.items() if k not in ("op", "output")}
    op = step.get("op")
    if op not in STEPS:
        raise StepError("string_steps", "op", f"unknown string operation {op!r}")
    try:
        return STEPS[op](col, **params)
    except TypeError as exc:
        raise StepError("string_steps", op, f"bad parameters {sorted(params)}: {exc}") from exc


def chain(col, steps: Sequence[Mapping[str, Any]]) -> Column:
    """Apply steps in order, each reading the previous step's result."""
    out = _c(col)
    for step in steps:
        out = step_column(out, step)
    return out


def string_steps(df: DataFrame, column: str, steps: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Apply steps that each read ``column`` and write their own ``output`` (in place if absent).

    Steps writing back to ``column`` compound, because later steps read the
    updated value. All results are added in one projection.
    """
    current = F.col(column)
    outputs: dict[str, Column] = {}
    for step in steps:
        result = step_column(current, step)
        target = step.get("output") or column
        outputs[target] = result
        if target == column:
            current = result
    return df.withColumns(outputs)
