"""Declared schemas of the nine raw sources.

Reading with a declared schema skips inference, keeps types stable across
files, and lets the loader reject values that do not fit.
"""

from pyspark.sql import types as T

_L, _S, _I, _D, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTS = _struct(
    ("ID", _L), ("post_author", _L), ("post_date", _TS), ("post_date_gmt", _TS),
    ("post_content", _S), ("post_title", _S), ("post_status", _S), ("post_name", _S),
    ("post_modified", _TS), ("post_parent", _L), ("guid", _S), ("menu_order", _I),
    ("post_type", _S), ("comment_count", _L),
)

POSTMETA = _struct(("meta_id", _L), ("post_id", _L), ("meta_key", _S), ("meta_value", _S))

USERMETA = _struct(("umeta_id", _L), ("user_id", _L), ("meta_key", _S), ("meta_value", _S))

# Capability flags of the manufacturer export (spelling as found in the export).
MANUFACTURER_FLAGS = [
    "cnc_milling", "cnc_turning", "conventional_milling", "conventional_turning",
    "sheet_metal_press_break", "sheet_metal_punching", "sheet_metal_weldings",
    "sheet_metal_inserts", "preffered_type_full_turnkey", "preffered_type_assemblies",
]

MANUFACTURER_PROFILES = _struct(
    ("post_id", _L), ("name", _S), ("vendors", _S), ("house", _S), ("country", _S),
    ("manufacture_country", _S), ("employees_num", _S), ("cnc_turning_notes", _S),
    ("certifications", _S), *[(f, _I) for f in MANUFACTURER_FLAGS], ("about", _S),
)

PROJECT_FLAGS = ["req_milling", "req_turning", "req_sheet_metal", "req_sheet_metal_inserts", "one_manufacturer"]

PROJECT_SHEETS = _struct(
    ("post_id", _L), ("agency", _S), ("approval_date", _S), ("parts", _S), ("plan", _S),
    *[(f, _I) for f in PROJECT_FLAGS], ("description", _S),
)

PART_SPECS = _struct(("post_id", _L), ("name", _S), ("quantity", _S), ("machining_process", _S), ("material", _S))

QUOTE_SHEETS = _struct(
    ("id", _L), ("post_id", _L), ("status", _S), ("project", _S), ("agency", _S),
    ("bids", _S), ("chosen_bids", _S), ("chosen_quote", _S),
)

PURCHASE_LINES = _struct(("memo", _S), ("rate", _D), ("quantity", _D), ("currency", _S))

DRAWING_FILES = _struct(("file_path", _S), ("content", _S))

PURCHASE_ORDERS = _struct(("order_line_id", _L), ("part_id", _L), ("manufacturer_id", _L), ("ordered_at", T.TimestampNTZType()),
                          ("rate", _D), ("quantity", _D), ("currency", _S))

SOURCES = {
    "posts": POSTS,
    "postmeta": POSTMETA,
    "usermeta": USERMETA,
    "manufacturer_profiles": MANUFACTURER_PROFILES,
    "project_sheets": PROJECT_SHEETS,
    "part_specs": PART_SPECS,
    "quote_sheets": QUOTE_SHEETS,
    "purchase_lines": PURCHASE_LINES,
    "drawing_files": DRAWING_FILES,
}
