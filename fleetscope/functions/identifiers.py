"""Canadian registration marks and ICAO24 transponder addresses.

Canada's civil marks ``C-FAAA`` .. ``C-FZZZ`` then ``C-GAAA`` .. ``C-GZZZ``
are assigned addresses in sequence from ``c00001``.  The four letters after
``C-`` read as a base-26 number whose first digit is F (0) or G (1), so the
address is ``0xC00001 + p*26^3 + a*26^2 + b*26 + c``.  Both directions are
plain column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import strip

# First address of the Canadian block and the number of marks it covers.
BLOCK_START = 0xC00001
BLOCK_SIZE = 2 * 26**3  # 35,152 marks: FAAA..FZZZ and GAAA..GZZZ


def normalized_mark(mark: Column) -> Column:
    """The four-letter form of a mark (``GOHS``), or null when invalid.

    Upper-case it; only if it then starts with C, remove every hyphen and the
    first C.  Valid marks are F or G followed by three letters A-Z.
    """
    upper = F.upper(strip(mark))
    without_c = F.when(
        upper.startswith("C"),
        F.regexp_replace(F.regexp_replace(upper, "-", ""), "^C", ""),
    ).otherwise(upper)
    return F.when(without_c.rlike(r"^[FG][A-Z]{3}\z"), without_c)


def mark_to_icao24(mark: Column) -> Column:
    """Six lower-case hex digits of a mark's address, null when invalid."""
    four = normalized_mark(mark)

    def letter(i: int) -> Column:
        return F.ascii(F.substring(four, i, 1)) - F.lit(65)

    series = F.when(F.substring(four, 1, 1) == "G", 1).otherwise(0)
    offset = series * 17576 + letter(2) * 676 + letter(3) * 26 + letter(4)
    return F.when(
        four.isNotNull(), F.format_string("%06x", F.lit(BLOCK_START) + offset)
    )


def icao24_to_mark(icao24: Column) -> Column:
    """The Canadian mark of an address (no ``C-``), null outside the block.

    The address must be exactly six hex digits in either case.
    """
    valid = icao24.rlike(r"^[0-9A-Fa-f]{6}\z")
    offset = F.conv(F.when(valid, icao24), 16, 10).cast("bigint") - F.lit(BLOCK_START)
    in_block = valid & (offset >= 0) & (offset < BLOCK_SIZE)
    rest = offset % 17576

    def letter(index: Column) -> Column:
        return F.char(F.lit(65) + index)

    mark = F.concat(
        F.when(offset < 17576, F.lit("F")).otherwise(F.lit("G")),
        letter(F.floor(rest / 676)),
        letter(F.floor(rest / 26) % 26),
        letter(rest % 26),
    )
    return F.when(in_block, mark)
