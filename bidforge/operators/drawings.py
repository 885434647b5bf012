"""Technical-drawing results: flattened rows, per-drawing summaries and part features.

Input is a table of ``(file_path, content)``: each file is one JSON document
of a result tree ``<name>.pdf-Results/PageP/TitleBlock.json``,
``.../SheetS/CanvasC/External_Dimensions.json`` and
``.../CanvasC/SectionalX/Measure.json``.  JSON is parsed once with
``try_parse_json``; numbers may come as JSON numbers or quoted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidforge.functions.bins import SIZE_COUNT_EDGES, VOLUME_EDGES, bin_label
from bidforge.functions.values import to_double

_REL_TITLE = r"^(Page[^/]*)/TitleBlock\.json$"
_REL_CANVAS = r"^(Page[^/]*)/(Sheet[^/]*)/(Canvas[^/]*)/External_Dimensions\.json$"
_REL_MEASURE = r"^(Page[^/]*)/(Sheet[^/]*)/(Canvas[^/]*)/(Sectional[^/]*)/Measure\.json$"
_EXACT = "decimal(38,18)"

LOG_OF_NOTHING = -999999.0

ROW_COLUMNS = [
    "name", "result_dir", "row_kind", "Page", "Sheet", "Canvas", "Sectional", "Item",
    "material_categorization_level_1", "material_categorization_level_2", "material_categorization_level_3",
    "enclosing_cuboid_volume", "nominal_size", "size_tolerance_deviation_lower",
    "size_tolerance_deviation_upper", "tolerance",
]


def _get(v, path: str, typ: str = "string") -> F.Column:
    return F.try_variant_get(v, path, typ)


def classify_files(files: DataFrame) -> DataFrame:
    """Parse each file's path and JSON: result_dir, name, kind, tree keys and the parsed document."""
    fp = F.col("file_path")
    result_dir = F.regexp_extract(fp, r"^(.*\.pdf-Results)/", 1)
    rel = F.regexp_extract(fp, r"^.*\.pdf-Results/(.*)$", 1)
    kind = (F.when(rel.rlike(_REL_TITLE), F.lit("page"))
            .when(rel.rlike(_REL_CANVAS), F.lit("canvas"))
            .when(rel.rlike(_REL_MEASURE), F.lit("measure")))
    df = files.select(
        "file_path",
        F.when(result_dir != "", result_dir).alias("result_dir"),
        rel.alias("rel"), kind.alias("kind"), F.try_parse_json("content").alias("doc"),
    )
    r = F.col("rel")
    return df.select(
        "file_path", "result_dir", "kind", "doc",
        F.regexp_extract("result_dir", r"([^/]*)\.pdf-Results$", 1).alias("name"),
        F.regexp_extract(r, r"^(Page[^/]*)/", 1).alias("Page"),
        F.when(F.col("kind") != "page", F.regexp_extract(r, r"^Page[^/]*/(Sheet[^/]*)/", 1)).alias("Sheet"),
        F.when(F.col("kind") != "page", F.regexp_extract(r, r"^Page[^/]*/Sheet[^/]*/(Canvas[^/]*)/", 1)).alias("Canvas"),
        F.when(F.col("kind") == "measure",
               F.regexp_extract(r, r"^Page[^/]*/Sheet[^/]*/Canvas[^/]*/(Sectional[^/]*)/", 1)).alias("Sectional"),
    )


def quarantined_files(files: DataFrame) -> DataFrame:
    """Files that give no rows, with the reason: invalid JSON, a wrong document shape, or an unknown path."""
    c = classify_files(files)
    measures = _get(F.col("doc"), "$", "array<variant>")
    reason = (F.when(F.col("result_dir").isNull() | F.col("kind").isNull(), F.lit("path outside a result tree"))
              .when(F.col("doc").isNull(), F.lit("invalid JSON"))
              .when((F.col("kind") == "measure") & measures.isNull(), F.lit("measure file is not an array")))
    return c.select("file_path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _measures(doc: F.Column) -> F.Column:
    """The entries of a measure file as typed structs; NULL if it is not an array."""

    def entry(m: F.Column, position: F.Column) -> F.Column:
        lower = _get(m, "$.label.size_tolerance.deviation_lower")
        upper = _get(m, "$.label.size_tolerance.deviation_upper")
        return F.struct(
            position.cast("int").alias("Item"),
            to_double(_get(m, "$.label.size.nominal_size")).alias("nominal_size"),
            to_double(lower).alias("size_tolerance_deviation_lower"),
            to_double(upper).alias("size_tolerance_deviation_upper"),
            (F.trim(upper).try_cast(_EXACT) - F.trim(lower).try_cast(_EXACT)).cast("double").alias("tolerance"))

    return F.transform(_get(doc, "$", "array<variant>"), entry)


def drawing_rows(files: DataFrame) -> DataFrame:
    """Flatten result files into page, canvas and measure rows; children carry their parents' fields.

    Files are read and parsed once.  Parents' fields reach their children by
    windows over the few files of a page, before measure files unfold.
    """
    c = classify_files(files).filter(F.col("result_dir").isNotNull() & F.col("doc").isNotNull() & F.col("kind").isNotNull())
    doc, kind = F.col("doc"), F.col("kind")
    levels = F.struct(*[_get(doc, f"$.material.material_category[{i}]").alias(f"material_categorization_level_{i + 1}")
                        for i in range(3)])
    depth, height, width = [to_double(_get(doc, f"$.enclosing_cuboid.{s}")) for s in ("depth", "height", "width")]
    typed = c.select(
        "name", "result_dir", kind.alias("row_kind"), "Page", "Sheet", "Canvas", "Sectional",
        F.when(kind == "page", levels).alias("levels"),
        F.when(kind == "canvas", depth * height * width).alias("volume"),
        F.when(kind == "measure", _measures(doc)).alias("measures"))
    page = Window.partitionBy("result_dir", "Page")
    canvas = Window.partitionBy("result_dir", "Page", "Sheet", "Canvas")
    placed = typed.withColumns({"levels": F.max("levels").over(page), "enclosing_cuboid_volume": F.max("volume").over(canvas)})
    # Page and canvas rows have no entries, but stay as one row each.
    unfolded = placed.withColumn("m", F.explode(F.when(F.col("row_kind") == "measure", F.col("measures")).otherwise(
        F.array(F.lit(None)))))
    return unfolded.select("*", "levels.*", "m.*").select(*ROW_COLUMNS)


def drawing_summary(rows: DataFrame) -> DataFrame:
    """Per drawing name: pages, material sets, volume set, size count, mean tolerance and tolerance bands."""
    t = F.col("tolerance")
    is_page = F.col("row_kind") == "page"
    return rows.groupBy("name").agg(
        F.count_distinct(F.when(is_page, F.col("result_dir")), F.when(is_page, F.col("Page"))).alias("num_pages"),
        *[F.array_sort(F.collect_set(f"material_categorization_level_{i}")).alias(f"level_{i}_set") for i in (1, 2, 3)],
        F.array_sort(F.collect_set("enclosing_cuboid_volume")).alias("volumes_set"),
        F.count("nominal_size").alias("num_nominal_sizes"),
        F.avg(t).alias("mean_tolerance"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t >= 0.1).alias("tolerance_01"),
        F.count_if((t >= 0.01) & (t < 0.1)).alias("tolerance_001"),
        F.count_if(t < 0.01).alias("tolerance_0001"),
    )


def name_lengths(parts: DataFrame) -> list[int]:
    """Distinct lengths of the non-empty part names: small metadata that drives the prefix join."""
    rows = parts.select(F.length("name").alias("n")).filter(F.col("n") > 0).distinct().collect()
    return sorted(r["n"] for r in rows)


def drawing_prefixes(drawing_names: DataFrame, lengths: list[int]) -> DataFrame:
    """Each distinct drawing name with its prefixes of the given lengths, as ``part_name``."""
    names = drawing_names.select(F.col("name").alias("drawing_name")).filter(F.col("drawing_name").isNotNull()).distinct()
    lens = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    return names.select(
        "drawing_name",
        F.explode(F.transform(F.filter(lens, lambda n: n <= F.length("drawing_name")),
                              lambda n: F.substring("drawing_name", F.lit(1), n))).alias("part_name"))


def match_drawings(parts: DataFrame, drawing_names: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Pair each part with every drawing whose name starts with the part's name, as an equi-join.

    Each distinct drawing name is expanded into its prefixes of the lengths
    that occur among part names; the prefix then joins the part name by
    hash.  Same rows as a ``startswith`` join, without a nested-loop join.
    """
    prefixes = drawing_prefixes(drawing_names, name_lengths(parts) if lengths is None else lengths)
    p = parts.select("post_id", F.col("name").alias("part_name")).filter(F.length("part_name") > 0)
    return p.join(prefixes, "part_name").select("post_id", "part_name", "drawing_name")


def part_drawing_features(parts: DataFrame, summary: DataFrame) -> DataFrame:
    """Reduce each part's matched drawings to 21 features (counts, materials, sizes, tolerances, volumes).

    They depend on the part's name alone, so they are built once for each distinct name.
    """
    s = summary.withColumnRenamed("name", "drawing_name").withColumn(
        "max_volume", F.coalesce(F.array_max("volumes_set"), F.lit(0.0)))
    names = parts.select(F.col("name").alias("part_name")).filter(F.length("part_name") > 0).distinct()
    m = names.join(drawing_prefixes(summary, name_lengths(parts)), "part_name").join(s, "drawing_name")
    sets = ["level_1_set", "level_2_set", "level_3_set"]
    agg = m.groupBy(F.col("part_name").alias("name")).agg(
        F.count(F.lit(1)).alias("num_werk_results"),
        *[F.size(F.collect_set(c)).alias(f"_n_{c}") for c in sets],
        *[F.min_by(c, "drawing_name").alias(f"first_material_categorization_level_{i}_set") for i, c in enumerate(sets, 1)],
        F.avg("num_nominal_sizes").alias("average_number_of_nominal_sizes"),
        F.avg("mean_tolerance").alias("average_tolerance"),
        F.avg("tolerance_01").alias("average_tolerance_01"),
        F.avg("tolerance_001").alias("average_tolerance_001"),
        F.avg("tolerance_0001").alias("average_tolerance_0001"),
        F.max("max_volume").alias("max_enclosing_cuboid_volume"),
        F.array_sort(F.collect_set("volumes_set")).alias("enclosing_cuboid_volumes_set_of_sets"),
        F.avg("num_pages").alias("average_num_pages_per_result"),
    )
    p = parts.select("post_id", "name").join(agg, "name", "left")
    n = F.coalesce(F.col("num_werk_results"), F.lit(0).cast("bigint"))
    same = F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit(None).cast("int")).when(
        (n > 0) & (F.col("_n_level_1_set") <= 1) & (F.col("_n_level_2_set") <= 1) & (F.col("_n_level_3_set") <= 1),
        F.lit(1)).otherwise(F.lit(0))
    vol = F.coalesce(F.col("max_enclosing_cuboid_volume"), F.lit(0.0))
    return p.select(
        "post_id", "name",
        n.alias("num_werk_results"),
        F.when(n > 0, 1).otherwise(0).alias("found_werk"),
        same.alias("is_material_categorization_levels_same"),
        *[f"first_material_categorization_level_{i}_set" for i in (1, 2, 3)],
        "average_number_of_nominal_sizes",
        bin_label("average_number_of_nominal_sizes", SIZE_COUNT_EDGES).alias("average_number_of_nominal_sizes_bucketed"),
        "average_tolerance",
        *[c for b in ("01", "001", "0001") for c in (
            F.col(f"average_tolerance_{b}"),
            bin_label(f"average_tolerance_{b}", SIZE_COUNT_EDGES).alias(f"average_tolerance_{b}_bucketed"))],
        vol.alias("max_enclosing_cuboid_volume"),
        F.when(vol > 0, F.ln(vol)).otherwise(F.lit(LOG_OF_NOTHING)).alias("log_max_enclosing_cuboid_volume"),
        F.cbrt(vol).alias("cube_root_max_enclosing_cuboid_volume"),
        bin_label(vol, VOLUME_EDGES).alias("max_enclosing_cuboid_volume_bucketed"),
        "enclosing_cuboid_volumes_set_of_sets",
        "average_num_pages_per_result",
    )


def price_training_set(priced_parts: DataFrame, features: DataFrame) -> DataFrame:
    """Parts with a mean purchase rate, at least one matched drawing and a positive largest volume."""
    f = features.select("post_id", F.col("num_werk_results").alias("num_drawing_matches"),
                        "max_enclosing_cuboid_volume", "max_enclosing_cuboid_volume_bucketed")
    return (priced_parts.filter(F.col("rate_mean").isNotNull()).select("post_id", "name", "rate_mean")
            .join(f, "post_id")
            .filter((F.col("num_drawing_matches") > 0) & (F.col("max_enclosing_cuboid_volume") > 0)))
