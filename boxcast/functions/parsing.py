"""Lenient parsers for the dirty text columns of raw box scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructType

# A game date: yyyy-MM-dd, optionally followed by a space or 'T' and a clock time.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"

# A plain decimal number such as "34", "12.5" or ".5" (after trimming blanks).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_game_date(c: Column | str) -> Column:
    """Date of a game, or NULL when the text is not a real calendar day.

    ``try_to_date`` alone would accept trailing junk and other layouts, so the
    shape is checked first and only the day part is parsed.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_minutes(c: Column | str) -> Column:
    """Minutes played as a double; anything that is not a plain number is 0.

    Clock forms such as ``"34:12"``, codes such as ``"DNP"``, blanks and NULL
    all become 0.0, matching how the ingest treats unparseable minutes.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double")).otherwise(F.lit(0.0))


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinite values, so missing is always SQL NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def null_non_finite(df, columns=None):
    """Turn NaN and +/-inf into NULL in every double column (or the ones given)."""
    schema: StructType = df.schema
    names = columns or [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]
    if not names:
        return df
    return df.withColumns({n: finite_or_null(F.col(f"`{n}`")) for n in names})


def numeric_columns(df) -> list[str]:
    """Names of numeric columns in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
