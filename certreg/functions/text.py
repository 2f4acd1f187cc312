"""Scalar text functions over Columns: cleaning, dates, status codes, integers, SIRETs.

All but ``decomposed`` are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space stripped from register values: the code points that Python's str.strip()
# removes, U+0009-000D, 001C-0020, 0085, 00A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values the CSV reader of the original exports treats as missing.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Status recoding of the ACTIF flag.
STATUS_CODES = {"Oui": "ACTIVE", "Non": "INACTIVE"}


def strip_ws(c: Column) -> Column:
    """Remove register white space from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(c: Column) -> Column:
    """Stripped text; blank or absent becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def raw_text(c: Column) -> Column:
    """Untrimmed text; an absent or empty element becomes null, white space alone is kept."""
    return F.nullif(c, F.lit(""))


def format_date(c: Column) -> Column:
    """A leading ``YYYY-MM-DD`` becomes ``DD/MM/YYYY`` (rest dropped); other text passes."""
    return F.regexp_replace(c, r"(?s)^([0-9]{4})-([0-9]{2})-([0-9]{2}).*$", "$3/$2/$1")


def recode_status(c: Column) -> Column:
    """``Oui`` → ``ACTIVE``, ``Non`` → ``INACTIVE``, case-sensitive; anything else passes."""
    expr = F.when(c == F.lit("Oui"), F.lit(STATUS_CODES["Oui"]))
    return expr.when(c == F.lit("Non"), F.lit(STATUS_CODES["Non"])).otherwise(c)


def digits_to_int(c: Column) -> Column:
    """Integer only when the text is ASCII digits and fits a bigint, else null."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def certifier_key(c: Column) -> Column:
    """A missing certifier SIRET becomes '' so that it can serve as a key."""
    return F.coalesce(c, F.lit(""))


def partner_siret_default(c: Column) -> Column:
    """CSV partner SIRET: missing → 'UNKNOWN', then stripped (a blank becomes '')."""
    return strip_ws(F.coalesce(c, F.lit("UNKNOWN")))


def siret_digits(c: Column) -> Column:
    """Keep ASCII digits only."""
    return F.regexp_replace(c, r"[^0-9]", "")


def text_preview(c: Column, n: int = 100) -> Column:
    """First ``n`` characters followed by '...', or 'None...' for null."""
    return F.concat(F.coalesce(F.substring(c, 1, n), F.lit("None")), F.lit("..."))


def null_tokens(c: Column) -> Column:
    """Missing-value tokens become null; every other value is kept exactly."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def row_bytes(cols: list[Column], null_text: str = "None") -> Column:
    """Sum of the UTF-8 sizes of the values written as text; null counts as ``null_text``."""
    parts = [F.octet_length(F.coalesce(c.cast("string"), F.lit(null_text))) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


@F.arrow_udf(StringType())
def decomposed(text: pa.Array) -> pa.Array:
    """Canonical decomposition (NFD), which Spark has no function for: an accent becomes a character of its own.

    The texts stay in Arrow's memory, a fraction of what they would take as Python strings.
    """
    return pc.utf8_normalize(text, "NFD")


def without_markup(c: Column) -> Column:
    """Text with a space for each HTML tag; a '<' that begins no tag stays."""
    return F.regexp_replace(c, "</?[A-Za-z][^>]*>", " ")


def search_words(c: Column) -> Column:
    """The runs of letters and decimal digits of a text, in lower case and without accents; null has none."""
    plain = F.lower(F.regexp_replace(decomposed(c), r"\p{Mn}+", ""))
    return F.coalesce(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.array().cast("array<string>"))
