"""Typed entity tables: quotes, bids, parts, agencies, manufacturers, users.

Each builder starts from the attribute pivot or a wide export and applies
the type rules of its entity: ids become ``bigint``, id lists become
``array<bigint>``, and missing values take the entity's sentinel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidforge.functions.bins import price_bucket
from bidforge.functions.calendar import add_calendar_columns
from bidforge.functions.idlists import parse_id_list
from bidforge.functions.values import blank_to, to_bigint, to_double, to_int, truncated_int
from bidforge.operators.attributes import current_attributes, pivot_entities
from bidforge.operators.common import measured

# Test accounts excluded from the business tables.
TEST_AGENCIES = (2901, 2902)
TEST_MANUFACTURERS = (1901, 1902, 1903, 1904, 1905)

# Attribute keys holding id lists.
ID_LIST_KEYS = ("bids", "chosen_bids", "parts", "engineers", "certifications")

QUOTE_KEYS = ["status", "project", "agency", "bids", "chosen_bids", "chosen_quote"]
BID_KEYS = ["manufacturer", "project", "currency", "bid_parts_0_won"]
PART_KEYS = ["name", "unit_price", "quantity", "coc", "machining_process"]
AGENCY_KEYS = ["country", "currency", "engineers"]

MANUFACTURER_ZERO_FLAGS = [
    "cnc_milling", "cnc_turning", "conventional_milling", "conventional_turning",
    "sheet_metal_press_break", "sheet_metal_punching", "sheet_metal_weldings",
    "preffered_type_full_turnkey", "preffered_type_assemblies",
]


def _not_in(c, values) -> F.Column:
    return ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))


def quote_table(posts: DataFrame, postmeta: DataFrame, test_agencies=TEST_AGENCIES) -> DataFrame:
    """Quote entities with integer project and agency and parsed bid id lists; test agencies removed."""
    q = pivot_entities(posts, postmeta, "quote", QUOTE_KEYS)
    q = q.select(
        "post_id", "post_date", "status",
        to_bigint("project").alias("project"),
        to_bigint("agency").alias("agency"),
        parse_id_list("bids").alias("bids"),
        parse_id_list("chosen_bids").alias("chosen_bids"),
        "chosen_quote",
    )
    return q.filter(_not_in("agency", test_agencies))


def quote_export(quote_sheets: DataFrame) -> DataFrame:
    """The quote export with typed ids and parsed bid lists."""
    return quote_sheets.select(
        "id", "post_id", "status", to_bigint("project").alias("project"), to_bigint("agency").alias("agency"),
        parse_id_list("bids").alias("bids"), parse_id_list("chosen_bids").alias("chosen_bids"),
        to_bigint("chosen_quote").alias("chosen_quote"))


def bid_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Bid entities with manufacturer, project, won flag of the first bid line and calendar columns."""
    b = pivot_entities(posts, postmeta, "bid", BID_KEYS).select(
        "post_id", "post_date",
        to_bigint("manufacturer").alias("manufacturer"),
        to_bigint("project").alias("project"),
        "currency",
        F.when(F.col("bid_parts_0_won") == F.lit("1"), 1).otherwise(0).alias("is_chosen"),
    )
    return add_calendar_columns(b, "bid", "post_date")


def part_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Part entities with -1 for a missing price or quantity, 'None' for a missing certificate, and a price bucket."""
    p = pivot_entities(posts, postmeta, "part", PART_KEYS).select(
        "post_id", "name",
        F.coalesce(to_double("unit_price"), F.lit(-1.0)).alias("unit_price"),
        F.coalesce(to_int("quantity"), F.lit(-1)).alias("quantity"),
        blank_to("coc", "None").alias("coc"),
        "machining_process",
    )
    return p.withColumn("price_bucket", price_bucket("unit_price"))


def agency_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Agency entities: country and currency as text ('' when missing) and engineer ids."""
    a = pivot_entities(posts, postmeta, "agency", AGENCY_KEYS, header=("post_title", "post_date"))
    return a.select(
        "post_id", "post_title", "post_date",
        F.coalesce("country", F.lit("")).alias("country"),
        F.coalesce("currency", F.lit("")).alias("currency"),
        parse_id_list("engineers").alias("engineers"),
    )


def clean_manufacturers(profiles: DataFrame, test_manufacturers=TEST_MANUFACTURERS) -> DataFrame:
    """Manufacturer export without test accounts; unanswered flags 0, missing notes ''."""
    m = profiles.filter(_not_in("post_id", test_manufacturers))
    return m.select(
        "post_id", "name",
        F.coalesce(to_bigint("vendors"), F.lit(0).cast("bigint")).alias("vendors"),
        F.coalesce("house", F.lit("")).alias("house"),
        "country", "manufacture_country", "employees_num",
        F.coalesce("cnc_turning_notes", F.lit("")).alias("cnc_turning_notes"),
        "certifications",
        *[F.coalesce(f, F.lit(0)).alias(f) for f in ["cnc_milling", "cnc_turning", "conventional_milling",
                                                    "conventional_turning", "sheet_metal_press_break",
                                                    "sheet_metal_punching", "sheet_metal_weldings"]],
        "sheet_metal_inserts",
        *[F.coalesce(f, F.lit(0)).alias(f) for f in ["preffered_type_full_turnkey", "preffered_type_assemblies"]],
    )


def part_quantities(part_specs: DataFrame) -> DataFrame:
    """Part export with its quantity text read as a truncated integer, 0 when not numeric."""
    return part_specs.select(
        "post_id", "name", "machining_process",
        F.coalesce(truncated_int("quantity"), F.lit(0)).alias("quantity"),
    )


def clean_part_specs(part_specs: DataFrame) -> DataFrame:
    """Long form of one indicator per machining-process value: each part crossed with the process vocabulary.

    The vocabulary is the set of distinct process texts, a small categorical
    domain; it is broadcast when its size is within the bound.
    """
    parts = part_quantities(part_specs)
    vocab = part_specs.select(F.col("machining_process").alias("process")).filter(F.col("process").isNotNull()).distinct()
    return parts.crossJoin(measured(vocab)).select(
        "post_id", "name", "quantity", "process",
        F.when(F.col("machining_process") == F.col("process"), 1).otherwise(0).alias("is_process"),
    )


def id_links(postmeta: DataFrame, keys=ID_LIST_KEYS) -> DataFrame:
    """Every element of every id-list attribute as a (post, key, position, id) link row."""
    cur = current_attributes(postmeta.filter(F.col("meta_key").isin(list(keys))))
    return cur.select(
        "post_id", "meta_key", F.posexplode(parse_id_list("meta_value")).alias("position", "linked_id")
    )


def _first_value(key: str, nonblank: bool) -> F.Column:
    cond = F.col("meta_key") == F.lit(key)
    if nonblank:
        cond = cond & F.col("meta_value").isNotNull() & (F.col("meta_value") != F.lit(""))
    return F.min_by("meta_value", F.when(cond, F.col("umeta_id")))


def _status_of(capabilities) -> F.Column:
    return (F.when(capabilities.contains('"vendor"'), F.lit("vendor"))
            .when(capabilities.contains('"pending_vendor"'), F.lit("pending_vendor")))


def user_entity_links(usermeta: DataFrame) -> DataFrame:
    """Zero to two rows per user: its manufacturer and agency posts, with the manufacturer's vendor status."""
    firsts = (
        usermeta.filter(F.col("meta_key").isin("rel_manufacturer", "rel_agency", "wp_capabilities"))
        .groupBy("user_id")
        .agg(
            _first_value("rel_manufacturer", True).alias("rel_manufacturer"),
            _first_value("rel_agency", True).alias("rel_agency"),
            _first_value("wp_capabilities", False).alias("capabilities"),
        )
    )
    links = F.array(
        F.struct(F.lit("manufacturer").alias("user_type"), F.col("rel_manufacturer").alias("link"),
                 F.coalesce(_status_of(F.col("capabilities")), F.lit("")).alias("user_type_status")),
        F.struct(F.lit("agency").alias("user_type"), F.col("rel_agency").alias("link"),
                 F.lit(None).cast("string").alias("user_type_status")),
    )
    return (
        firsts.select("user_id", F.inline(F.filter(links, lambda x: x["link"].isNotNull())))
        .select("user_id", "user_type", to_bigint("link").alias("user_type_post_id"), "user_type_status")
    )


def vendor_status(usermeta: DataFrame) -> DataFrame:
    """Best vendor status per linked manufacturer (vendor, then pending vendor) and its number of users."""
    links = user_entity_links(usermeta).filter(
        (F.col("user_type") == "manufacturer") & F.col("user_type_post_id").isNotNull()
    )
    return links.groupBy(F.col("user_type_post_id").alias("manufacturer_id")).agg(
        F.when(F.bool_or(F.col("user_type_status") == "vendor"), F.lit("vendor"))
        .when(F.bool_or(F.col("user_type_status") == "pending_vendor"), F.lit("pending_vendor"))
        .alias("vendor_status"),
        F.count_distinct("user_id").alias("num_users"),
    )
