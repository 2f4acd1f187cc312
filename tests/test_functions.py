"""Scalar functions against plain-Python statements of the same rules, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from certreg.functions import text as T

# Text built from the characters that matter: digits, separators, Unicode spaces, letters.
ALPHABET = "0123456789-/:T .,+aOuinN\t\n  　\u0085²é"
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14),
                 st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}.{0,6}\Z"))


def py_clean(v):
    if v is None:
        return None
    return v.strip() or None


def py_int(v):
    if v is None or not re.fullmatch(r"[0-9]+", v, re.ASCII):
        return None
    n = int(v)
    return n if n < 2 ** 63 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_scalar_functions(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    c = F.col("v")
    out = df.select("i", T.clean_text(c).alias("clean"),
                    T.digits_to_int(T.clean_text(c)).alias("n"), T.recode_status(T.clean_text(c)).alias("status"),
                    T.siret_digits(c).alias("digits"), T.text_preview(c, 5).alias("preview"),
                    T.null_tokens(c).alias("tokens")).orderBy("i").collect()
    for v, r in zip(values, out):
        cleaned = py_clean(v)
        assert r.clean == cleaned
        assert r.n == py_int(cleaned)
        assert r.status == {"Oui": "ACTIVE", "Non": "INACTIVE"}.get(cleaned, cleaned)
        assert r.digits == (None if v is None else re.sub(r"[^0-9]", "", v))
        assert r.preview == (v[:5] if v is not None else "None") + "..."
        assert r.tokens == (None if v is None or v in T.MISSING_TOKENS else v)


def test_row_bytes_counts_utf8_and_null_text(spark):
    df = spark.createDataFrame([("é", None, "ab ")], "a string, b string, c string")
    assert df.select(T.row_bytes([F.col("a"), F.col("b"), F.col("c")]).alias("n")).first().n == 2 + 4 + 4


def test_dates_are_rewritten_whatever_follows_them(spark):
    pairs = {"2024-01-31": "31/01/2024", "2024-13-45T10:00": "45/13/2024", "2019-03-04 \nx": "04/03/2019", "31/01/2024": "31/01/2024",
             "24-01-31": "24-01-31", "x2024-01-31": "x2024-01-31", "2024-1-31": "2024-1-31", "": "", None: None}
    rows = spark.createDataFrame([(k, v) for k, v in pairs.items()], "given string, want string")
    assert rows.where(~T.format_date(F.col("given")).eqNullSafe(F.col("want"))).count() == 0


def test_decomposing_long_texts_makes_no_python_strings():
    import tracemalloc

    import pyarrow as pa

    from certreg.functions.text import decomposed
    texts = pa.array(["Métallurgie " * 400] * 1000 + [None])
    tracemalloc.start()
    try:
        got = decomposed.func(texts)
        assert tracemalloc.get_traced_memory()[1] < 100_000
    finally:
        tracemalloc.stop()
    assert got[0].as_py() == "Métallurgie " * 400 and got[1000].as_py() is None
