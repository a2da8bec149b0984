"""Lenient parsing of feed cells and of names carried by file paths.

Feed cells arrive as text.  A number is accepted when, after trimming white
space, it is a plain ASCII decimal with an optional sign, fraction and
exponent; its value is truncated toward zero and must fit the target type.
Anything else (thousands separators, ``N/A``, blanks) becomes null.  Parsing
goes through ``decimal(38,18)`` so that 16-digit product codes stay exact and
the result does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Characters trimmed from numbers: white space of ASCII and Unicode, the no-break space and the byte order mark.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]))
DATE_TEXT_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest digit count that always fits the type, and the open range a truncated value must lie in.
_FAST_DIGITS = {"int": 9, "bigint": 18}
_RANGE = {"int": (-2147483649, 2147483648), "bigint": (-9223372036854775809, 9223372036854775808)}


def lenient_integer(c: Column | str, type_name: str) -> Column:
    """Parse text into ``int`` or ``bigint``; null when unreadable or out of range.

    Plain short integers (the common case) are cast directly; everything else
    goes through an exact decimal and a range check, so no cast can fail and
    nothing depends on the ANSI setting.
    """
    text = _col(c)
    t = F.trim(text, F.lit(WHITE_SPACE))
    simple = text.rlike(rf"^[+-]?[0-9]{{1,{_FAST_DIGITS[type_name]}}}$")
    exact = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    lo, hi = _RANGE[type_name]
    in_range = (exact > F.lit(str(lo)).cast("decimal(38,0)")) & (exact < F.lit(str(hi)).cast("decimal(38,0)"))
    return F.when(simple, text.cast(type_name)).otherwise(F.when(in_range, exact.cast(type_name)))



def path_part(path: Column | str, n: int) -> Column:
    """The n-th (1-based) '/'-separated part of a path, null when absent."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(n))


def file_name_of(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def brand_folder_of(path: Column | str) -> Column:
    """Second part of ``transformed/<brand folder>/<file>``."""
    return path_part(path, 2)


def date_text_of(file_name: Column | str) -> Column:
    """Text after the last '_' up to the next '.' (to the end when there is none)."""
    return F.substring_index(F.substring_index(_col(file_name), "_", -1), ".", 1)


def date_from_file_name(file_name: Column | str) -> Column:
    """Report date carried by a file name ``<DIST>_<yyyyMMdd>.<ext>``.

    Only exactly eight digits forming a real calendar date count; anything
    else ('final', seven digits, '20261231 (1)', 20260230) gives null.
    """
    text = date_text_of(file_name)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def distributor_of_file(file_name: Column | str) -> Column:
    """Text of the file name before its last '_' (the sending distributor)."""
    name = _col(file_name)
    last = F.length(name) - F.locate("_", F.reverse(name))
    return F.when(F.locate("_", name) > 0, F.substring(name, F.lit(1), last))
