"""Text expressions for spreadsheet CSV: cleaning, field splitting, quoting.

All of these are built-in column expressions (regular expressions and
higher-order array functions), so they run inside generated code on the
executors with no Python per row.

Splitting follows the spreadsheet reader's rules: a double quote switches
quoted mode on and off anywhere in a field, a doubled quote inside quotes
stands for one quote, commas inside quotes are text, the quote characters
themselves are dropped, and spaces are kept. A line is split on single
lines only; an unterminated quote runs to the end of its line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One field: characters that are neither quote nor comma, and quoted chunks
# (doubled quotes inside; closed by a single quote or the line end). The
# look-behind starts a field at the line start or right after a comma. The
# quantifiers are possessive, so a field of any length is read without recursion.
_FIELD = r'(?<=^|,)[^",]*+(?:"[^"]*+(?:""[^"]*+)*+(?:"|$)[^",]*+)*+'
# A quoted chunk inside one field, with its inner text captured.
_QUOTED_CHUNK = r'"([^"]*+(?:""[^"]*+)*+)(?:"|$)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: str | Column) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(text), "^" + BOM, "")


def strip_cr(text: str | Column) -> Column:
    """Remove every carriage return."""
    return F.regexp_replace(_col(text), "\r", "")


def trim_spaces(text: str | Column) -> Column:
    """Trim leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.btrim(_col(text), F.lit(" "))


def clean_line(text: str | Column, strip_leading_bom: Column | bool = True) -> Column:
    """A raw uploaded line without BOM and carriage returns (spaces kept)."""
    c = _col(text)
    if isinstance(strip_leading_bom, bool):
        c = strip_bom(c) if strip_leading_bom else c
    else:
        c = F.when(strip_leading_bom, strip_bom(c)).otherwise(c)
    return strip_cr(c)


def is_blank(text: str | Column) -> Column:
    """True for an empty line or one of spaces only."""
    return trim_spaces(text) == F.lit("")


def csv_fields(line: str | Column) -> Column:
    """array<string> of the CSV fields of one line (see module notes)."""
    return F.transform(_raw_fields(line), _unquoted)


def csv_values(record: str | Column) -> Column:
    """Like :func:`csv_fields` for a whole record, which may hold line breaks inside
    quotes; a field without any character is null, ``""`` is an empty string."""
    return F.transform(_raw_fields(record), lambda f: F.when(f != F.lit(""), _unquoted(f)))


def _raw_fields(line: str | Column) -> Column:
    return F.regexp_extract_all(_col(line), F.lit(_FIELD), 0)


def _unquoted(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, _QUOTED_CHUNK, "$1"), F.lit('""'), F.lit('"'))


def csv_quote(value: str | Column, quote_empty: bool = True) -> Column:
    """One CSV field: quoted (inner quotes doubled) if it holds a comma,
    quote or line break; an empty string as ``""`` (unless ``quote_empty``
    is false); null as an empty field."""
    v = _col(value).cast("string")
    needs = v.rlike('[",\r\n]')
    if quote_empty:
        needs = needs | (v == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(v), F.lit(""))


def always_quoted(value: str | Column) -> Column:
    """A field that is always quoted, inner quotes doubled; null as empty."""
    v = _col(value).cast("string")
    return F.coalesce(
        F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")
    )


def bare(value: str | Column) -> Column:
    """A field printed as it is, with no quoting; null as an empty field."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def timestamp_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00``, with the fraction when it is not zero."""
    c = _col(ts)
    fraction = F.date_format(c, "SSSSSS")
    frac_text = F.when(
        fraction != F.lit("000000"),
        F.concat(F.lit("."), F.regexp_replace(fraction, "0+$", "")),
    ).otherwise(F.lit(""))
    return F.when(
        c.isNotNull(),
        F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), frac_text, F.date_format(c, "x")),
    )


def name_order(name: str | Column, collation: str | None) -> Column:
    """Sorts names by the rules of a language (``ja``, ``de``) or by the general ones
    (``UNICODE``), nulls last; without a collation by code point."""
    c = _col(name)
    return (F.collate(c, collation) if collation else c).asc_nulls_last()


def join_fields(fields: list[Column], sep: str = ",") -> Column:
    """Join already-encoded fields into one line."""
    return F.concat_ws(sep, *fields)
