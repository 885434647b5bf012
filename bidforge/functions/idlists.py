"""Parsing of id-list attributes into ``array<bigint>``.

Link attributes (bids, chosen bids, parts, engineers, certifications) arrive in
one of three text encodings: a bare id, a bracket list ``[1,2]`` or a flat PHP
serialized array ``a:2:{i:0;s:7:"1004545";i:1;i:8;}``.  White space is
ignored, order and repeats are kept, and anything unparsable gives ``[]``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidforge.functions.values import col_of

# One PHP array entry: an integer index, then the value as a quoted string or an integer.
PHP_ENTRY = r'i:\d+;(?:s:\d+:"|i:)(-?\d+)'
BARE_ID = r"^-?\d+$"
BRACKET_LIST = r"^\[(-?\d+(,-?\d+)*)?\]$"
PHP_ARRAY = r"^a:\d+:\{.*\}$"


def _to_ids(texts: Column) -> Column:
    ids = F.transform(texts, lambda x: x.try_cast("bigint"))
    return F.filter(ids, lambda x: x.isNotNull())


def parse_id_list(c) -> Column:
    """Id list text to ``array<bigint>``; NULL, blank or unparsable text gives ``[]``."""
    s = F.regexp_replace(col_of(c), r"\s+", "")
    empty = F.array().cast("array<bigint>")
    return (
        F.when(s.isNull() | (s == ""), empty)
        .when(s.rlike(BARE_ID), _to_ids(F.array(s)))
        .when(s.rlike(BRACKET_LIST), _to_ids(F.regexp_extract_all(s, F.lit(r"(-?\d+)"), 1)))
        .when(s.rlike(PHP_ARRAY), _to_ids(F.regexp_extract_all(s, F.lit(PHP_ENTRY), 1)))
        .otherwise(empty)
    )
