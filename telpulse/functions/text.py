"""Text cleaning for codes, postal codes, reasons and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_upper(c) -> Column:
    """Trimmed, upper-cased text; blanks stay blank."""
    return F.upper(F.trim(_col(c)))


def code(c) -> Column:
    """Trimmed, upper-cased code with blank text as null."""
    return F.nullif(trim_upper(c), F.lit(""))


def code_or_unknown(c) -> Column:
    """Cleaned code, with null or blank as 'UNKNOWN'."""
    return F.coalesce(code(c), F.lit("UNKNOWN"))


def ebill_flag(c) -> Column:
    """E-bill indicator: cleaned code with 'YES' folded to 'Y'."""
    v = code(c)
    return F.when(v == "YES", F.lit("Y")).otherwise(v)


def postal_prefix(c) -> Column:
    """First three characters of a postal code without spaces or hyphens; null if shorter."""
    packed = F.regexp_replace(F.upper(_col(c)), r"[ \-]", "")
    return F.when(F.length(packed) >= 3, F.substring(packed, 1, 3))


def normalize_text(c) -> Column:
    """Trim, fold inner white-space runs to one space, lower-case (Unicode aware)."""
    squeezed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"(?U)^\s+|\s+$", ""))


def url_path(c) -> Column:
    """Lower-cased path of a URL: the part after the host and before '?'."""
    no_query = F.regexp_extract(_col(c), r"^[^?#]*", 0)
    path = F.regexp_extract(no_query, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?(.*)$", 1)
    return F.lower(path)


def url_page(c) -> Column:
    """A page identity: the whole URL up to '?', lower-cased."""
    return F.lower(F.regexp_extract(_col(c), r"^[^?]*", 0))


def extract_nth(c, pattern: str, n: int, group: int = 1, dtype: str = "string") -> Column:
    """Group ``group`` of the ``n``-th match (from 1) of a pattern, as ``dtype``;
    null without that many matches or if it doesn't fit the type."""
    return F.get(F.regexp_extract_all(_col(c), F.lit(pattern), F.lit(group)), F.lit(n - 1)).try_cast(dtype)
