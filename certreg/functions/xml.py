"""Access to parsed FICHE structs: first element at a path, child lists, element counts.

Every element is parsed as an array, so "the first element at path A/B" is
``get(get(rec.A, 0).B, 0)``.  ``get`` returns null out of bounds, so a missing parent
anywhere on the path gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first(c: Column) -> Column:
    """First element of a parsed array (null when absent)."""
    return F.get(c, 0)


def element(rec: Column, path: str) -> Column:
    """First element at ``path``, taking the first match at each step."""
    x = rec
    for tag in path.split("/"):
        x = first(x.getField(tag))
    return x


def elements(rec: Column, path: str) -> Column:
    """All elements named by the last step of ``path`` under the first match of the rest."""
    steps = path.split("/")
    x = rec
    for tag in steps[:-1]:
        x = first(x.getField(tag))
    return x.getField(steps[-1])


def count_elements(rec: Column, path: str) -> Column:
    """Number of elements at ``path`` (0 when a parent is absent), as int."""
    return F.coalesce(F.size(elements(rec, path)), F.lit(0)).cast("int")


def has_element(rec: Column, tag: str) -> Column:
    """True when the record has at least one ``tag`` child, even an empty one."""
    return F.coalesce(F.size(rec.getField(tag)) > 0, F.lit(False))
