"""Reference SQL of the jobs whose result is fully determined, in DuckDB's dialect.

Each constant is one ``SELECT`` over views named after the raw source tables
(``posts``, ``postmeta``, ``usermeta``, ``manufacturer_profiles``,
``project_sheets``, ``part_specs``, ``quote_sheets``, ``purchase_lines``,
``drawing_files``) that states what the job of the same name returns, with
the jobs' default parameters.  It is a second, independent statement of each
job's rules: the test suite runs both and compares the rows.

The statements share their building blocks (latest attribute values, typed
entities, pairs) as common table expressions, assembled below.
"""

from __future__ import annotations

# Test accounts excluded from the business tables.
TEST_AGENCIES = "2901, 2902"
TEST_MANUFACTURERS = "1901, 1902, 1903, 1904, 1905"

SCENARIO_COLUMNS = [
    "req_milling", "req_turning", "req_sheet_metal", "req_sheet_metal_inserts", "plan", "one_manufacturer",
    "num_distinct_parts_binned", "total_quantity_of_parts_binned",
]

# Bin edges of the project features and of the largest drawing volume.
PARTS_PER_PROJECT_EDGES = [1, 4, 11, 20]
TOTAL_QUANTITY_EDGES = [0, 1, 10, 30, 100, 200]
VOLUME_EDGES = [0] + [2 ** i for i in range(25)]

# The 37 unit-price edges: fixed steps up to 900, then every 100 from 1000 to 2000.
PRICE_EDGES = [1, 1.5, 2.5, 4, 6, 10, 15, 20, 30, 50, 65, 80, 100, 125, 150, 200, 250, 300, 350, 400,
               450, 500, 600, 700, 800, 900] + list(range(1000, 2001, 100))


def _int_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def _num_text(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


def _id_list(x: str) -> str:
    s = f"regexp_replace({x}, '\\s+', '', 'g')"
    ids = "list_filter(list_transform({m}, lambda v: TRY_CAST(v AS BIGINT)), lambda v: v IS NOT NULL)"
    return (
        f"(CASE WHEN {s} IS NULL OR {s} = '' THEN []::BIGINT[] "
        f"WHEN regexp_full_match({s}, '-?[0-9]+') THEN {ids.format(m=f'[{s}]')} "
        f"WHEN regexp_full_match({s}, '\\[(-?[0-9]+(,-?[0-9]+)*)?\\]') "
        f"THEN {ids.format(m=f'regexp_extract_all({s}, ' + repr('-?[0-9]+') + ')')} "
        f"WHEN regexp_full_match({s}, 'a:[0-9]+:\\{{.*\\}}') "
        f"THEN {ids.format(m=f'regexp_extract_all({s}, ' + repr('i:[0-9]+;(?:s:[0-9]+:\"|i:)(-?[0-9]+)') + ', 1)')} "
        f"ELSE []::BIGINT[] END)"
    )


def _edge(e) -> str:
    return str(int(e)) if float(e).is_integer() else str(e)


def _bin(x: str, edges) -> str:
    edges = sorted(edges)
    parts = [f"WHEN {x} IS NULL OR isnan({x}::DOUBLE) THEN NULL", f"WHEN {x} < {edges[0]} THEN '<{_edge(edges[0])}'"]
    for lo, hi in zip(edges, edges[1:]):
        parts.append(f"WHEN {x} < {hi} THEN '[{_edge(lo)}-{_edge(hi)})'")
    return f"(CASE {' '.join(parts)} ELSE '>={_edge(edges[-1])}' END)"


def _strict_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END)"


def _pivot(name: str, post_type: str, keys, header=("post_date",)) -> str:
    cols = ", ".join(f"max(l.meta_value) FILTER (WHERE l.meta_key = '{k}') AS {k}" for k in keys)
    head = ", ".join(f"p.{h}" for h in header)
    return (f"{name} AS (SELECT p.ID AS post_id, {head}, {cols} FROM posts p JOIN latest l ON l.post_id = p.ID "
            f"WHERE p.post_type = '{post_type}' GROUP BY p.ID, {head})")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LATEST = ("latest AS (SELECT post_id, meta_key, arg_max_null(meta_value, meta_id) AS meta_value, "
          "max(meta_id) AS meta_id, count(*) AS n_versions FROM postmeta "
          "WHERE NOT starts_with(meta_key, '_') GROUP BY post_id, meta_key)")

QUOTES = [
    LATEST,
    _pivot("quote_raw", "quote", ["status", "project", "agency", "bids", "chosen_bids", "chosen_quote"]),
    f"""quotes AS (SELECT post_id, post_date, status, {_int_text('project')} AS project, {_int_text('agency')} AS agency,
      {_id_list('bids')} AS bids, {_id_list('chosen_bids')} AS chosen_bids, chosen_quote FROM quote_raw
      WHERE {_int_text('agency')} IS NULL OR {_int_text('agency')} NOT IN ({TEST_AGENCIES}))""",
]

BIDS = [
    _pivot("bid_raw", "bid", ["manufacturer", "project", "currency", "bid_parts_0_won"]),
    f"""bids AS (SELECT post_id, post_date, {_int_text('manufacturer')} AS manufacturer, {_int_text('project')} AS project,
      currency, (CASE WHEN bid_parts_0_won = '1' THEN 1 ELSE 0 END)::INTEGER AS is_chosen,
      coalesce(year(post_date), 0)::INTEGER AS bid_year, coalesce(month(post_date), 0)::INTEGER AS bid_month,
      coalesce(day(post_date), 0)::INTEGER AS bid_day, coalesce(strftime(post_date, '%Y-%m'), '0-0') AS bid_Ym,
      coalesce(year(post_date)::VARCHAR || '-' || month(post_date)::VARCHAR, '0-0') AS bid_year_month FROM bid_raw)""",
]

ENRICHED_QUOTES = QUOTES + BIDS + [
    """bid_makers AS (SELECT post_id AS bid_id, manufacturer FROM bids WHERE manufacturer IS NOT NULL)""",
    """quote_refs AS (SELECT DISTINCT post_id, unnest(bids) AS bid_id, 0 AS won FROM quotes
      UNION SELECT DISTINCT post_id, unnest(chosen_bids) AS bid_id, 1 AS won FROM quotes)""",
    """resolved AS (SELECT r.post_id, list(m.manufacturer ORDER BY r.bid_id) FILTER (WHERE r.won = 0) AS c,
      list(m.manufacturer ORDER BY r.bid_id) FILTER (WHERE r.won = 1) AS w
      FROM quote_refs r JOIN bid_makers m ON m.bid_id = r.bid_id GROUP BY r.post_id)""",
    """enriched_quotes AS (SELECT q.post_id, q.project, q.agency,
      coalesce(r.c, []::BIGINT[]) AS competing_manufacturers, coalesce(r.w, []::BIGINT[]) AS winning_manufacturers,
      len(coalesce(r.c, []::BIGINT[]))::INTEGER AS num_candidates, len(q.chosen_bids) > 0 AS is_bid_chosen
      FROM quotes q LEFT JOIN resolved r ON r.post_id = q.post_id)""",
]

CLEAN_MANUFACTURERS_CTE = [
    f"""clean_manufacturers AS (SELECT post_id, name, coalesce({_int_text('vendors')}, 0) AS vendors,
      coalesce(house, '') AS house, country, manufacture_country, employees_num,
      coalesce(cnc_turning_notes, '') AS cnc_turning_notes, certifications,
      coalesce(cnc_milling, 0) AS cnc_milling, coalesce(cnc_turning, 0) AS cnc_turning,
      coalesce(conventional_milling, 0) AS conventional_milling, coalesce(conventional_turning, 0) AS conventional_turning,
      coalesce(sheet_metal_press_break, 0) AS sheet_metal_press_break, coalesce(sheet_metal_punching, 0) AS sheet_metal_punching,
      coalesce(sheet_metal_weldings, 0) AS sheet_metal_weldings, sheet_metal_inserts,
      coalesce(preffered_type_full_turnkey, 0) AS preffered_type_full_turnkey,
      coalesce(preffered_type_assemblies, 0) AS preffered_type_assemblies
      FROM manufacturer_profiles WHERE post_id NOT IN ({TEST_MANUFACTURERS}))""",
]

USER_LINKS = [
    """firsts AS (SELECT user_id,
      arg_min(meta_value, umeta_id) FILTER (WHERE meta_key = 'rel_manufacturer' AND meta_value IS NOT NULL AND meta_value <> '') AS rel_m,
      arg_min(meta_value, umeta_id) FILTER (WHERE meta_key = 'rel_agency' AND meta_value IS NOT NULL AND meta_value <> '') AS rel_a,
      arg_min_null(meta_value, umeta_id) FILTER (WHERE meta_key = 'wp_capabilities') AS caps
      FROM usermeta GROUP BY user_id)""",
    f"""user_links AS (
      SELECT user_id, 'manufacturer' AS user_type, {_int_text('rel_m')} AS user_type_post_id,
        CASE WHEN contains(caps, '"vendor"') THEN 'vendor' WHEN contains(caps, '"pending_vendor"') THEN 'pending_vendor'
        ELSE '' END AS user_type_status FROM firsts WHERE rel_m IS NOT NULL
      UNION ALL
      SELECT user_id, 'agency', {_int_text('rel_a')}, NULL FROM firsts WHERE rel_a IS NOT NULL)""",
    """statuses AS (SELECT user_type_post_id AS manufacturer_id,
      CASE WHEN bool_or(user_type_status = 'vendor') THEN 'vendor'
           WHEN bool_or(user_type_status = 'pending_vendor') THEN 'pending_vendor' END AS vendor_status,
      count(DISTINCT user_id) AS num_users
      FROM user_links WHERE user_type = 'manufacturer' AND user_type_post_id IS NOT NULL GROUP BY 1)""",
]

ENRICHED_MANUFACTURERS = ENRICHED_QUOTES + CLEAN_MANUFACTURERS_CTE + USER_LINKS + [
    """participation AS (SELECT m.post_id, coalesce(c.n, 0) AS num_participations FROM clean_manufacturers m
      LEFT JOIN (SELECT mid, count(*) AS n FROM (SELECT unnest(competing_manufacturers) AS mid FROM enriched_quotes)
      GROUP BY mid) c ON c.mid = m.post_id)""",
    """enriched_manufacturers AS (SELECT m.post_id, p.post_title AS manufacturer_name, p.post_date AS creation_date,
      coalesce(year(p.post_date), 0)::INTEGER AS creation_year, coalesce(month(p.post_date), 0)::INTEGER AS creation_month,
      coalesce(strftime(p.post_date, '%Y-%m'), '0-0') AS creation_Ym, pc.num_participations, s.vendor_status,
      m.country, m.manufacture_country, m.employees_num, m.cnc_milling, m.cnc_turning, m.sheet_metal_inserts,
      m.sheet_metal_weldings, m.sheet_metal_punching
      FROM clean_manufacturers m JOIN participation pc ON pc.post_id = m.post_id
      LEFT JOIN posts p ON p.ID = m.post_id LEFT JOIN statuses s ON s.manufacturer_id = m.post_id)""",
]

PART_QUANTITIES = f"""part_quantities AS (SELECT post_id, name, machining_process,
      coalesce(TRY_CAST(trunc({_num_text('quantity')}) AS INTEGER), 0) AS quantity FROM part_specs)"""

PROJECT_TOTALS = [
    PART_QUANTITIES,
    f"""listed_parts AS (SELECT post_id, unnest({_id_list('parts')}) AS part_id FROM project_sheets)""",
    """part_totals AS (SELECT l.post_id, sum(coalesce(q.quantity, 0))::BIGINT AS total FROM listed_parts l
      LEFT JOIN part_quantities q ON q.post_id = l.part_id GROUP BY l.post_id)""",
    f"""project_totals AS (SELECT post_id, num_distinct_parts, {_bin('num_distinct_parts', PARTS_PER_PROJECT_EDGES)} AS num_distinct_parts_binned,
      total_quantity_of_parts, {_bin('total_quantity_of_parts', TOTAL_QUANTITY_EDGES)} AS total_quantity_of_parts_binned
      FROM (SELECT s.post_id, (CASE WHEN s.parts IS NULL THEN 0 ELSE len(string_split(s.parts, ',')) END)::INTEGER AS num_distinct_parts,
        coalesce(t.total, 0)::BIGINT AS total_quantity_of_parts FROM project_sheets s LEFT JOIN part_totals t ON t.post_id = s.post_id))""",
]

QUOTE_COUNTS = [
    """quote_counts AS (SELECT s.post_id, coalesce(c.n, 0)::BIGINT AS is_quote_carried_out FROM project_sheets s
      LEFT JOIN (SELECT project, count(*) AS n FROM quotes WHERE project IS NOT NULL GROUP BY project) c ON c.project = s.post_id)""",
]

LEAD_DAYS = "floor((epoch_us({a}::TIMESTAMP) - epoch_us({c}))::DOUBLE / 86400000000.0)::BIGINT"

ENRICHED_PROJECTS = QUOTES + PROJECT_TOTALS + QUOTE_COUNTS + [
    f"""enriched_projects AS (SELECT s.post_id, s.agency, s.plan, s.approval_date, coalesce(s.req_milling, 0) AS req_milling,
      coalesce(s.req_turning, 0) AS req_turning, s.req_sheet_metal, s.req_sheet_metal_inserts,
      coalesce(s.one_manufacturer, 0) AS one_manufacturer, p.post_date AS created, strftime(p.post_date, '%Y-%m') AS created_Ym,
      t.num_distinct_parts, t.num_distinct_parts_binned, t.total_quantity_of_parts, t.total_quantity_of_parts_binned,
      qc.is_quote_carried_out, {LEAD_DAYS.format(a=_strict_date('s.approval_date'), c='p.post_date')} AS approval_lead_days
      FROM project_sheets s JOIN posts p ON p.ID = s.post_id AND p.post_date IS NOT NULL
      JOIN project_totals t ON t.post_id = s.post_id JOIN quote_counts qc ON qc.post_id = s.post_id)""",
]

_ISO_CODES = ["IL", "CN", "HU", "US", "TR", "TW", "KP", "MX", "AF", "IN", "SV", "HK", "KR", "IT", "TH", "VN"]
_COUNTRY_NAMES = {"India": "IN", "Israel": "IL", "China": "CN", "Afghanistan": "AF", "El Salvador": "SV", "Hong Kong": "HK"}


def _iso(x: str) -> str:
    whens = [f"WHEN {x} = '{c}' THEN '{c}'" for c in _ISO_CODES]
    whens += [f"WHEN {x} = '{n}' THEN '{c}'" for n, c in _COUNTRY_NAMES.items()]
    return f"(CASE {' '.join(whens)} END)"


WIN_RATE = """win_rate AS (SELECT bid_Ym, manufacturer, sum(1 - is_chosen)::BIGINT AS lost, sum(is_chosen)::BIGINT AS won,
      count(*) AS total_bids, 100.0 * sum(is_chosen) / count(*) AS success_rate
      FROM bids WHERE manufacturer IS NOT NULL GROUP BY bid_Ym, manufacturer)"""

PAIRS = ENRICHED_MANUFACTURERS + PROJECT_TOTALS + QUOTE_COUNTS + ENRICHED_PROJECTS[len(QUOTES) + len(PROJECT_TOTALS) + len(QUOTE_COUNTS):] + [
    f"""candidates AS (SELECT q.post_id AS post_id_quote, p.post_id AS post_id_project, m.post_id AS post_id_manuf,
      q.agency, (CASE WHEN list_contains(q.competing_manufacturers, m.post_id) THEN 1 ELSE 0 END)::INTEGER AS is_manuf_bid,
      p.plan, p.req_milling, p.req_turning, p.req_sheet_metal, p.req_sheet_metal_inserts, p.one_manufacturer,
      p.num_distinct_parts_binned, p.total_quantity_of_parts_binned, m.employees_num, {_iso('m.country')} AS country,
      m.cnc_milling, m.cnc_turning, m.sheet_metal_inserts, m.sheet_metal_weldings, m.sheet_metal_punching,
      m.manufacturer_name, m.manufacture_country, m.vendor_status
      FROM enriched_quotes q JOIN enriched_projects p ON q.project = p.post_id CROSS JOIN enriched_manufacturers m)""",
    """active AS (SELECT c.*, b.manuf_num_bids FROM candidates c
      JOIN (SELECT post_id_manuf, sum(is_manuf_bid)::BIGINT AS manuf_num_bids FROM candidates GROUP BY 1) b
      ON b.post_id_manuf = c.post_id_manuf WHERE b.manuf_num_bids >= 4)""",
]

FIXED_SCORE = "(((post_id_project * 31 + post_id_manuf * 17) % 101)::DOUBLE / 100.0)"

LABEL_SCORES = PAIRS + [
    f"""label_scores AS (SELECT post_id_project, post_id_manuf, max(is_manuf_bid) AS is_manuf_bid, {FIXED_SCORE} AS score
      FROM active GROUP BY post_id_project, post_id_manuf)""",
    """top_k AS (SELECT * FROM (SELECT post_id_project,
      row_number() OVER (PARTITION BY post_id_project ORDER BY score DESC, post_id_manuf)::INTEGER AS rank,
      post_id_manuf, score, is_manuf_bid FROM label_scores) WHERE rank <= 5)""",
]

SCENARIO_CODE = ("(coalesce(req_milling, 0) + 2 * coalesce(req_turning, 0) + 4 * coalesce(req_sheet_metal, 0) "
                 "+ 8 * coalesce(req_sheet_metal_inserts, 0) + 16 * coalesce(one_manufacturer, 0) "
                 "+ 32 * coalesce(length(plan), 0))")

_SCEN = ", ".join(SCENARIO_COLUMNS)


def _grid(name: str, score: str) -> str:
    return f"""{name} AS (SELECT {_SCEN}, rank, post_id_manuf, predBidProb, manufacturer_name, manufacture_country, vendor_status
      FROM (SELECT s.*, m.post_id_manuf, {score} AS predBidProb, m.manufacturer_name, m.manufacture_country, m.vendor_status,
        row_number() OVER (PARTITION BY {', '.join('s.' + c for c in SCENARIO_COLUMNS)}
          ORDER BY {score} DESC, m.post_id_manuf)::INTEGER AS rank
        FROM (SELECT *, {SCENARIO_CODE} AS c FROM scenarios) s CROSS JOIN grid_manufacturers m) WHERE rank <= 10)"""


GRIDS = PAIRS + [
    "scenarios AS (SELECT * FROM " + " CROSS JOIN ".join(
        f"(SELECT DISTINCT {c} FROM enriched_projects WHERE {c} IS NOT NULL)" for c in SCENARIO_COLUMNS) + ")",
    """grid_manufacturers AS (SELECT DISTINCT post_id_manuf, manufacturer_name, manufacture_country, vendor_status FROM active)""",
    _grid("grid_a", "((m.post_id_manuf * 17 + s.c * 31) % 101)::DOUBLE / 100.0"),
    _grid("grid_b", "((m.post_id_manuf * 13 + s.c * 7) % 97)::DOUBLE / 96.0"),
]

DRAWING_NAMES = """drawing_names AS (SELECT DISTINCT regexp_extract(file_path, '([^/]*)[.]pdf-Results/', 1) AS name
      FROM drawing_files WHERE json_valid(content) AND regexp_matches(file_path, '[.]pdf-Results/'))"""

CURRENT_ATTRIBUTES = _with(LATEST) + "SELECT post_id, meta_key, meta_value, meta_id, n_versions FROM latest"

QUOTE_TABLE = _with(*QUOTES) + "SELECT * FROM quotes"

BID_TABLE = _with(LATEST, *BIDS) + "SELECT * FROM bids"

PART_TABLE = _with(
    LATEST, _pivot("part_raw", "part", ["name", "unit_price", "quantity", "coc", "machining_process"]),
) + f"""SELECT post_id, name, unit_price, quantity, coc, machining_process,
    len(list_filter([{', '.join(str(float(e)) for e in PRICE_EDGES)}], lambda e: e <= unit_price))::INTEGER AS price_bucket
  FROM (SELECT post_id, name, coalesce({_num_text('unit_price')}, -1.0) AS unit_price,
    coalesce(TRY_CAST({_int_text('quantity')} AS INTEGER), -1) AS quantity,
    CASE WHEN coc IS NULL OR coc = '' THEN 'None' ELSE coc END AS coc, machining_process FROM part_raw)"""

AGENCY_TABLE = _with(LATEST, _pivot("agency_raw", "agency", ["country", "currency", "engineers"], ("post_title", "post_date"))) + \
    f"""SELECT post_id, post_title, post_date, coalesce(country, '') AS country, coalesce(currency, '') AS currency,
    {_id_list('engineers')} AS engineers FROM agency_raw"""

CLEAN_MANUFACTURERS = _with(*CLEAN_MANUFACTURERS_CTE) + "SELECT * FROM clean_manufacturers"

CLEAN_PART_SPECS = _with(PART_QUANTITIES) + """SELECT q.post_id, q.name, q.quantity, v.process,
    (CASE WHEN q.machining_process = v.process THEN 1 ELSE 0 END)::INTEGER AS is_process FROM part_quantities q
  CROSS JOIN (SELECT DISTINCT machining_process AS process FROM part_specs WHERE machining_process IS NOT NULL) v"""

ID_LINKS = _with(LATEST) + f"""SELECT post_id, meta_key, (pos - 1)::INTEGER AS position, linked_id FROM (
    SELECT post_id, meta_key, unnest(ids) AS linked_id, generate_subscripts(ids, 1) AS pos FROM (
      SELECT post_id, meta_key, {_id_list('meta_value')} AS ids FROM latest
      WHERE meta_key IN ('bids', 'chosen_bids', 'parts', 'engineers', 'certifications')))"""

USER_ENTITY_LINKS = _with(*USER_LINKS) + "SELECT * FROM user_links"

VENDOR_STATUS = _with(*USER_LINKS) + "SELECT * FROM statuses"

ENRICH_QUOTES = _with(*ENRICHED_QUOTES) + "SELECT * FROM enriched_quotes"

PARTICIPATION_COUNTS = _with(*ENRICHED_MANUFACTURERS) + "SELECT * FROM participation"

ENRICH_MANUFACTURERS = _with(*ENRICHED_MANUFACTURERS) + "SELECT * FROM enriched_manufacturers"

PROJECT_PART_TOTALS = _with(*PROJECT_TOTALS) + "SELECT * FROM project_totals"

PROJECT_QUOTE_COUNTS = _with(*QUOTES, *QUOTE_COUNTS) + "SELECT * FROM quote_counts"

APPROVAL_LEAD_TIME = f"""SELECT post_id, created, approval, {LEAD_DAYS.format(a='approval', c='created')} AS approval_lead_days
  FROM (SELECT s.post_id, p.post_date AS created, {_strict_date('s.approval_date')} AS approval
        FROM project_sheets s JOIN posts p ON p.ID = s.post_id)"""

ENRICH_PROJECTS = _with(*ENRICHED_PROJECTS) + "SELECT * FROM enriched_projects"

STANDARDIZE_COUNTRIES = f"""SELECT post_id, country, {_iso('country')} AS country_iso, manufacture_country,
    {_iso('manufacture_country')} AS manufacture_country_iso FROM manufacturer_profiles"""

REFERENCED_BID_IDS = _with(*QUOTES) + """SELECT r.bid_id, EXISTS (SELECT 1 FROM posts p WHERE p.ID = r.bid_id AND p.post_type = 'bid')
    AS is_bid_post, r.num_quotes FROM (SELECT bid_id, count(DISTINCT post_id) AS num_quotes
    FROM (SELECT post_id, unnest(bids) AS bid_id FROM quotes) GROUP BY bid_id) r"""

PROJECTS_WITH_MANY_QUOTES = _with(*QUOTES) + """SELECT project, count(*) AS num_quotes, list(post_id ORDER BY post_id) AS quote_ids
  FROM quotes WHERE project IS NOT NULL GROUP BY project HAVING count(*) > 1"""

MONTHLY_WIN_RATE = _with(LATEST, *BIDS, WIN_RATE) + "SELECT * FROM win_rate"

MONTHLY_PROJECT_FUNNEL = _with(*ENRICHED_PROJECTS) + f"""SELECT created_Ym, count(*) AS num_projects,
    sum(is_quote_carried_out)::BIGINT AS num_projects_with_quote,
    count(*) FILTER (WHERE {_strict_date('approval_date')} IS NOT NULL) AS num_projects_approved,
    100.0 * sum(is_quote_carried_out) / count(*) AS pct_projects_with_quote,
    CASE WHEN sum(is_quote_carried_out) > 0 THEN 100.0 * count(*) FILTER (WHERE {_strict_date('approval_date')} IS NOT NULL)
      / sum(is_quote_carried_out) END AS pct_approved_out_of_with_quote
  FROM enriched_projects GROUP BY created_Ym"""

MONTHLY_NEW_MANUFACTURERS = _with(*ENRICHED_MANUFACTURERS) + """SELECT creation_Ym, count(*) AS num_manufacturers
  FROM enriched_manufacturers GROUP BY creation_Ym"""

SUCCESS_BY_COMPETITION = _with(*ENRICHED_QUOTES) + """SELECT num_candidates, w AS num_quotes_with_chosen_bid,
    wo AS num_quotes_without_chosen_bid, 100.0 * w / (w + wo) AS success_rate
  FROM (SELECT num_candidates, nullif(count(*) FILTER (WHERE is_bid_chosen), 0) AS w,
    nullif(count(*) FILTER (WHERE NOT is_bid_chosen), 0) AS wo FROM enriched_quotes GROUP BY num_candidates)"""

MONTHLY_BID_VOLUME = _with(LATEST, *BIDS) + """SELECT bid_Ym, count(*) AS num_bids, sum(is_chosen)::BIGINT AS num_chosen_bids
  FROM bids GROUP BY bid_Ym"""

POOLED_WIN_RATE = _with(LATEST, *BIDS) + """SELECT bid_Ym, count(*) AS total_bids, sum(is_chosen)::BIGINT AS won,
    100.0 * sum(is_chosen) / count(*) AS success_rate FROM bids WHERE manufacturer IS NOT NULL GROUP BY bid_Ym"""

WIN_RATE_PERCENTILES = _with(LATEST, *BIDS, WIN_RATE) + "SELECT bid_Ym, " + ", ".join(
    f"quantile_cont(success_rate, {q}) AS success_rate_p{n}"
    for q, n in [(0.05, "05"), (0.25, "25"), (0.5, "50"), (0.75, "75"), (0.95, "95"), (0.99, "99")]
) + " FROM win_rate GROUP BY bid_Ym"

MANUFACTURER_SCORECARD = _with(*ENRICHED_MANUFACTURERS, WIN_RATE) + """SELECT m.post_id, m.manufacturer_name, m.country,
    m.vendor_status, m.num_participations, w.bid_Ym, coalesce(w.total_bids, 0) AS total_bids, coalesce(w.won, 0) AS won,
    w.success_rate FROM enriched_manufacturers m LEFT JOIN win_rate w ON w.manufacturer = m.post_id"""

AGENCY_SCORECARD = _with(*ENRICHED_PROJECTS, *ENRICHED_QUOTES[len(QUOTES):]) + f"""SELECT a.agency, a.num_projects,
    a.num_quoted_projects, coalesce(b.n, 0) AS num_bidding_manufacturers
  FROM (SELECT {_int_text('agency')} AS agency, count(*) AS num_projects,
      count(*) FILTER (WHERE is_quote_carried_out > 0) AS num_quoted_projects
      FROM enriched_projects WHERE {_int_text('agency')} IS NOT NULL GROUP BY 1) a
  LEFT JOIN (SELECT {_int_text('p.agency')} AS agency, count(DISTINCT m) AS n
      FROM (SELECT project, unnest(competing_manufacturers) AS m FROM enriched_quotes) q
      JOIN enriched_projects p ON p.post_id = q.project GROUP BY 1) b ON b.agency = a.agency"""

PARTICIPATION_HISTOGRAM = _with(*ENRICHED_MANUFACTURERS) + """SELECT b.bin::INTEGER AS bin, r.lo + b.bin * r.w AS lower,
    r.lo + b.bin * r.w + r.w AS upper,
    (SELECT count(*) FROM participation v WHERE v.num_participations >= r.lo + b.bin * r.w
       AND (v.num_participations < r.lo + (b.bin + 1) * r.w OR (b.bin = 59 AND v.num_participations = r.hi))) AS count
  FROM range(60) b(bin), (SELECT lo, hi, (hi - lo) / 60.0 AS w FROM (
    SELECT CASE WHEN min(num_participations) = max(num_participations) THEN min(num_participations) - 0.5
                ELSE min(num_participations)::DOUBLE END AS lo,
           CASE WHEN min(num_participations) = max(num_participations) THEN max(num_participations) + 0.5
                ELSE max(num_participations)::DOUBLE END AS hi FROM participation)) r"""

ITEM_SUMMARY = """item_summary AS (SELECT memo AS item_name, min(rate) AS rate_min, max(rate) AS rate_max,
      count(rate) AS rate_count, avg(rate) AS rate_mean, min(quantity) AS quantity_min, max(quantity) AS quantity_max,
      coalesce(string_agg(currency, ', ' ORDER BY currency), '') AS currencies
      FROM purchase_lines WHERE memo IS NOT NULL AND memo <> '' GROUP BY memo)"""

ITEM_PRICE_SUMMARY = _with(ITEM_SUMMARY) + "SELECT * FROM item_summary"

PRICE_LINE_STATS = _with(ITEM_SUMMARY) + """SELECT l.memo, l.rate, l.quantity, l.currency, s.rate_mean AS average_Rate,
    s.rate_min AS min_Rate, s.rate_max AS max_Rate, s.rate_count AS num_duplicates, s.currencies AS Currencies
  FROM purchase_lines l LEFT JOIN item_summary s ON s.item_name = l.memo"""

ATTACH_PRICES = _with(ITEM_SUMMARY) + f"""SELECT p.post_id, p.name, p.unit_price, s.rate_min, s.rate_max, s.rate_count,
    s.rate_mean, s.currencies FROM ({PART_TABLE}) p
  LEFT JOIN item_summary s ON s.item_name = p.name"""

MATCH_DRAWINGS = _with(DRAWING_NAMES) + f"""SELECT p.post_id, p.name AS part_name, d.name AS drawing_name
  FROM ({PART_TABLE}) p JOIN drawing_names d ON p.name <> '' AND starts_with(d.name, p.name)"""

CANDIDATE_PAIRS = _with(*PAIRS) + """SELECT post_id_quote, post_id_project, post_id_manuf, agency, is_manuf_bid, plan,
    req_milling, req_turning, req_sheet_metal, req_sheet_metal_inserts, one_manufacturer, num_distinct_parts_binned,
    total_quantity_of_parts_binned, employees_num, country, cnc_milling, cnc_turning, sheet_metal_inserts,
    sheet_metal_weldings, sheet_metal_punching FROM candidates"""

ACTIVE_PAIRS = _with(*PAIRS) + """SELECT post_id_quote, post_id_project, post_id_manuf, is_manuf_bid, manuf_num_bids,
    req_milling, req_turning, cnc_milling, cnc_turning FROM active"""

FILTER_CAPABLE_PAIRS = _with(*PAIRS) + """SELECT post_id_quote, post_id_project, post_id_manuf, is_manuf_bid, manuf_num_bids
  FROM active WHERE cnc_milling >= req_milling AND cnc_turning >= req_turning"""

RELABEL_INCAPABLE_PAIRS = _with(*PAIRS) + """SELECT post_id_quote, post_id_manuf,
    CASE WHEN cnc_milling < req_milling OR cnc_turning < req_turning THEN 0 ELSE is_manuf_bid END AS is_manuf_bid,
    is_manuf_bid AS original_label FROM active"""

AGENCY_BIDS = """agency_bids AS (SELECT a.agency, m.post_id AS post_id_manuf, coalesce(s.n, 0)::BIGINT AS num_bids
      FROM (SELECT DISTINCT agency FROM candidates) a CROSS JOIN enriched_manufacturers m
      LEFT JOIN (SELECT agency, post_id_manuf, sum(is_manuf_bid) AS n FROM candidates GROUP BY agency, post_id_manuf) s
      ON s.agency IS NOT DISTINCT FROM a.agency AND s.post_id_manuf = m.post_id)"""

AGENCY_MANUFACTURER_BIDS = _with(*PAIRS, AGENCY_BIDS) + "SELECT * FROM agency_bids"

TOP_MANUFACTURERS_PER_AGENCY = _with(*PAIRS, AGENCY_BIDS) + """SELECT * FROM (SELECT agency, post_id_manuf, num_bids,
    row_number() OVER (PARTITION BY agency ORDER BY num_bids DESC, post_id_manuf)::INTEGER AS rank FROM agency_bids)
  WHERE rank <= 2"""

PROJECT_PART_DETAILS = _with(*PAIRS) + f"""SELECT c.post_id_quote, c.post_id_manuf, c.post_id_project, l.position,
    l.part_id, q.name AS part_name, q.quantity, c.is_manuf_bid
  FROM candidates c JOIN (
    SELECT s.post_id, x.position, x.part_id FROM project_sheets s
    LEFT JOIN (SELECT post_id, unnest(ids) AS part_id, (generate_subscripts(ids, 1) - 1)::INTEGER AS position
               FROM (SELECT post_id, {_id_list('parts')} AS ids FROM project_sheets)) x ON x.post_id = s.post_id) l
    ON l.post_id = c.post_id_project
  LEFT JOIN part_quantities q ON q.post_id = l.part_id"""


def _txt(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'None')"


CROSS_FEATURES = _with(*PAIRS) + "SELECT post_id_quote, post_id_manuf, " + ", ".join(
    f"CAST(post_id_manuf AS VARCHAR) || '_' || {_txt(c)} AS post_id_manuf__{c}"
    for c in ["plan", "req_sheet_metal_inserts", "req_sheet_metal", "one_manufacturer", "num_distinct_parts_binned",
              "total_quantity_of_parts_binned"]
) + f", {_txt('sheet_metal_weldings')} || '_' || {_txt('sheet_metal_punching')} AS sheet_metal_weldings__sheet_metal_punching FROM active"

LABEL_SCORE_MATRIX = _with(*LABEL_SCORES) + "SELECT post_id_project, post_id_manuf, is_manuf_bid, score FROM label_scores"

TOP_K_PER_PROJECT = _with(*LABEL_SCORES) + "SELECT * FROM top_k"

RANK_FOR_PROJECT = _with(*PAIRS) + f"""SELECT post_id_project, post_id_quote, post_id_manuf, score, is_manuf_bid,
    competing_manufacturers, row_number() OVER (ORDER BY score DESC, post_id_manuf, post_id_quote)::INTEGER AS rank
  FROM (SELECT a.*, {FIXED_SCORE} AS score, q.competing_manufacturers FROM active a
    JOIN enriched_quotes q ON q.post_id = a.post_id_quote
    WHERE a.post_id_project = (SELECT min(post_id_project) FROM active))"""

RANKING_QUALITY = _with(*LABEL_SCORES) + """SELECT t.post_id_project, n.n_bidders, t.hits,
    100.0 * t.hits / least(n.n_bidders, 5) AS success_pct, 100.0 * t.d / 5 AS unique_preds_pct
  FROM (SELECT post_id_project, count(*) FILTER (WHERE is_manuf_bid = 1)::INTEGER AS hits, count(DISTINCT score) AS d
        FROM top_k GROUP BY post_id_project) t
  JOIN (SELECT project, arg_min(num_candidates, post_id)::INTEGER AS n_bidders FROM enriched_quotes GROUP BY project) n
    ON n.project = t.post_id_project WHERE n.n_bidders > 0"""

ROC_PR_CURVES = _with(*LABEL_SCORES) + """SELECT post_id_manuf, threshold, tp, fp, tp / nullif(pos, 0) AS tpr,
    fp / nullif(neg, 0) AS fpr, tp / nullif(tp + fp, 0) AS precision, tp / nullif(pos, 0) AS recall
  FROM (SELECT t.post_id_manuf, t.score AS threshold,
      count(*) FILTER (WHERE s.score >= t.score AND s.is_manuf_bid = 1) AS tp,
      count(*) FILTER (WHERE s.score >= t.score AND s.is_manuf_bid = 0) AS fp,
      count(*) FILTER (WHERE s.is_manuf_bid = 1) AS pos, count(*) FILTER (WHERE s.is_manuf_bid = 0) AS neg
    FROM (SELECT DISTINCT post_id_manuf, score FROM label_scores) t
    JOIN label_scores s ON s.post_id_manuf = t.post_id_manuf GROUP BY t.post_id_manuf, t.score)"""

SCORE_DISTRIBUTION = _with(*LABEL_SCORES) + """SELECT post_id_manuf, is_manuf_bid, bin, lower, count,
    count / (n * w) AS density FROM (SELECT g.post_id_manuf, g.is_manuf_bid, b.bin::INTEGER AS bin, g.n, g.w,
    g.lo + b.bin * g.w AS lower,
    (SELECT count(*) FROM label_scores s WHERE s.post_id_manuf = g.post_id_manuf AND s.is_manuf_bid = g.is_manuf_bid
       AND s.score >= g.lo + b.bin * g.w AND (s.score < g.lo + (b.bin + 1) * g.w OR (b.bin = 9 AND s.score = g.hi))) AS count
  FROM range(10) b(bin), (SELECT post_id_manuf, is_manuf_bid, n, lo, hi, (hi - lo) / 10.0 AS w FROM (
    SELECT post_id_manuf, is_manuf_bid, count(*) AS n,
      CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
      CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
    FROM label_scores GROUP BY post_id_manuf, is_manuf_bid)) g)"""

PREDICTION_SUMMARY = _with(*LABEL_SCORES) + """SELECT (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END)::INTEGER AS prediction,
    avg(score) AS mean_score, count(*) AS num_pairs, sum(is_manuf_bid)::BIGINT AS num_actual_bids
  FROM label_scores GROUP BY 1"""

RECOMMENDATION_GRID = _with(*GRIDS) + "SELECT * FROM grid_a"

RECOMMENDATIONS_EXPORT = _with(*GRIDS) + f"""SELECT {_SCEN}, '' AS separator, rank, post_id_manuf, predBidProb,
    manufacturer_name, manufacture_country, vendor_status FROM grid_a"""

READ_RECOMMENDATIONS = _with(*GRIDS) + "SELECT " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in SCENARIO_COLUMNS
) + ", rank, post_id_manuf, predBidProb, manufacturer_name, manufacture_country, vendor_status FROM grid_a"

LOOKUP_RECOMMENDATIONS = _with(*GRIDS) + f"""SELECT {', '.join('g.' + c for c in SCENARIO_COLUMNS)},
    row_number() OVER (PARTITION BY {', '.join('g.' + c for c in SCENARIO_COLUMNS)} ORDER BY g.rank)::INTEGER AS new_rank,
    g.rank, g.post_id_manuf, g.predBidProb, g.manufacture_country
  FROM grid_a g JOIN (SELECT DISTINCT {_SCEN} FROM enriched_projects) r
    ON {' AND '.join(f'g.{c} IS NOT DISTINCT FROM r.{c}' for c in SCENARIO_COLUMNS)}"""

COMPARE_RANKINGS = _with(*GRIDS) + f"""SELECT {', '.join('a.' + c for c in SCENARIO_COLUMNS)}, a.rank, a.post_id_manuf,
    a.predBidProb, b.post_id_manuf AS post_id_manuf_model_b, b.predBidProb AS predBidProb_model_b,
    b.manufacturer_name AS manufacturer_name_model_b
  FROM grid_a a LEFT JOIN grid_b b ON a.rank = b.rank AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in SCENARIO_COLUMNS)}"""

SCENARIO_DOMAINS = _with(*GRIDS) + " UNION ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM grid_a" for c in SCENARIO_COLUMNS
) + """ UNION SELECT 'manufacture_country', manufacture_country FROM grid_a WHERE manufacture_country IS NOT NULL
  UNION SELECT 'manufacture_country', manufacture_country FROM grid_b WHERE manufacture_country IS NOT NULL"""

RECONCILE_PROJECTS = _with(LATEST, _pivot("side_a", "project", ["agency", "plan", "approval_date", "parts"])) + """SELECT
    coalesce(a.post_id, b.post_id) AS post_id, a.post_id IS NOT NULL AS in_a, b.post_id IS NOT NULL AS in_b,
    """ + ",\n    ".join(
    f"coalesce(a.post_id IS NOT NULL AND b.post_id IS NOT NULL AND a.{c} IS NOT DISTINCT FROM b.{c}, false) AS {c}_is_eq"
    for c in ["agency", "plan", "approval_date", "parts"]
) + " FROM side_a a FULL OUTER JOIN project_sheets b ON a.post_id = b.post_id"

FIND_ENTITY = _with("target AS (SELECT min(post_id) AS tid FROM quote_sheets)") + " UNION ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS VARCHAR) AS row_id FROM {t}, target WHERE {c} = target.tid"
     for t, c, k in [("posts", "ID", "ID"), ("postmeta", "post_id", "meta_id"), ("project_sheets", "post_id", "post_id"),
                     ("part_specs", "post_id", "post_id"), ("manufacturer_profiles", "post_id", "post_id"),
                     ("quote_sheets", "post_id", "id")]]
    + [f"SELECT '{t}', '{c}', CAST({k} AS VARCHAR) FROM {t}, target WHERE trim({c}) = CAST(target.tid AS VARCHAR)"
       for t, c, k in [("project_sheets", "agency", "post_id"), ("quote_sheets", "project", "id"), ("quote_sheets", "agency", "id")]]
    + [f"SELECT 'quote_sheets', '{c}', CAST(id AS VARCHAR) FROM quote_sheets, target WHERE list_contains({_id_list(c)}, target.tid)"
       for c in ["bids", "chosen_bids"]]
)

BID_LINES_CTE = [
    LATEST, *BIDS,
    f"""bid_lines AS (SELECT x.post_id AS bid_id, b.manufacturer, x.line, {_int_text('x.part')} AS part_id,
      {_num_text('x.qty')} AS quantity, {_num_text('x.unit_price')} AS unit_price,
      (CASE WHEN x.won = '1' THEN 1 ELSE 0 END)::INTEGER AS won, upper(trim(coalesce(b.currency, ''))) AS currency
      FROM (SELECT post_id, regexp_extract(meta_key, '^bid_parts_([0-9]+)_', 1)::INTEGER AS line,
          max(meta_value) FILTER (WHERE regexp_full_match(meta_key, 'bid_parts_[0-9]+_part')) AS part,
          max(meta_value) FILTER (WHERE regexp_full_match(meta_key, 'bid_parts_[0-9]+_qty')) AS qty,
          max(meta_value) FILTER (WHERE regexp_full_match(meta_key, 'bid_parts_[0-9]+_unit_price')) AS unit_price,
          max(meta_value) FILTER (WHERE regexp_full_match(meta_key, 'bid_parts_[0-9]+_won')) AS won
        FROM latest WHERE regexp_full_match(meta_key, 'bid_parts_[0-9]+_(part|qty|unit_price|won)') GROUP BY 1, 2) x
      JOIN bids b ON b.post_id = x.post_id)""",
]

BID_LINES = _with(*BID_LINES_CTE) + "SELECT * FROM bid_lines"

BID_PRICE_SPREAD = _with(*BID_LINES_CTE) + """SELECT part_id, currency, count(*) AS num_bid_lines, count(DISTINCT bid_id) AS num_bids,
    count(DISTINCT manufacturer) AS num_manufacturers, min(unit_price) AS unit_price_min, max(unit_price) AS unit_price_max,
    avg(unit_price) AS unit_price_mean,
    CASE WHEN min(unit_price) > 0 THEN max(unit_price) / min(unit_price) END AS price_spread_ratio
  FROM bid_lines WHERE part_id IS NOT NULL GROUP BY part_id, currency"""

BID_RESPONSE_TIME = _with(*QUOTES, *BIDS) + f"""SELECT r.post_id_quote, r.bid_id, b.manufacturer, r.quote_date, b.post_date AS bid_date,
    {LEAD_DAYS.format(a='b.post_date', c='r.quote_date')} AS response_days
  FROM (SELECT DISTINCT post_id AS post_id_quote, post_date AS quote_date, unnest(bids) AS bid_id FROM quotes) r
  JOIN bids b ON b.post_id = r.bid_id"""

MANUFACTURER_RESPONSE_SUMMARY = _with(*QUOTES, *BIDS) + f"""SELECT manufacturer, coalesce(strftime(bid_date, '%Y-%m'), '0-0') AS bid_Ym,
    count(response_days) AS num_timed_bids, quantile_cont(response_days, 0.5) AS median_response_days,
    quantile_cont(response_days, 0.9) AS p90_response_days, count(*) FILTER (WHERE response_days < 0) AS num_bids_before_quote
  FROM (SELECT b.manufacturer, b.post_date AS bid_date, {LEAD_DAYS.format(a='b.post_date', c='r.quote_date')} AS response_days
    FROM (SELECT DISTINCT post_id AS post_id_quote, post_date AS quote_date, unnest(bids) AS bid_id FROM quotes) r
    JOIN bids b ON b.post_id = r.bid_id WHERE b.manufacturer IS NOT NULL) GROUP BY 1, 2"""

BID_VS_PURCHASE_PRICE = _with(*BID_LINES_CTE) + f"""SELECT p.post_id, p.name, b.currency, b.n AS num_priced_bid_lines,
    b.mean AS bid_unit_price_mean, b.lo AS bid_unit_price_min, b.hi AS bid_unit_price_max, s.rate_mean AS purchase_rate_mean,
    CASE WHEN s.rate_mean > 0 THEN b.mean / s.rate_mean END AS bid_to_purchase_ratio
  FROM ({PART_TABLE}) p
  JOIN (SELECT part_id, currency, count(*) AS n, avg(unit_price) AS mean, min(unit_price) AS lo, max(unit_price) AS hi
        FROM bid_lines WHERE part_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL) b ON b.part_id = p.post_id
  LEFT JOIN (SELECT memo, upper(trim(coalesce(currency, ''))) AS currency, avg(rate) AS rate_mean
        FROM purchase_lines WHERE memo <> '' GROUP BY ALL) s ON s.memo = p.name AND s.currency = b.currency"""

QUOTE_OUTCOME_BY_AGENCY = _with(*ENRICHED_QUOTES) + """SELECT e.agency, coalesce(strftime(q.post_date, '%Y-%m'), '0-0') AS quote_Ym,
    count(*) AS num_quotes, count(*) FILTER (WHERE e.is_bid_chosen) AS num_quotes_with_chosen_bid,
    avg(e.num_candidates) AS mean_num_candidates
  FROM enriched_quotes e JOIN quotes q ON q.post_id = e.post_id GROUP BY 1, 2"""

# The jobs whose result these statements state, by job name.
AWARD_OPTIONS = _with(*QUOTES, *BID_LINES_CTE[1:], """offers AS (SELECT q.post_id AS post_id_quote, l.currency, l.bid_id, l.part_id,
        sum(l.quantity * l.unit_price) AS price
    FROM (SELECT post_id, unnest(list_distinct(bids)) AS bid_id FROM quotes) q JOIN bid_lines l USING (bid_id)
    WHERE l.part_id IS NOT NULL AND l.quantity > 0 AND l.unit_price > 0 AND isfinite(l.quantity) AND isfinite(l.unit_price)
    GROUP BY ALL)""", """cheapest AS (SELECT post_id_quote, currency, count(*) AS num_parts, sum(price) AS split_cost
    FROM (SELECT post_id_quote, currency, part_id, min(price) AS price FROM offers GROUP BY ALL) GROUP BY ALL)""",
    """totals AS (SELECT post_id_quote, currency, bid_id, count(*) AS parts, sum(price) AS cost FROM offers GROUP BY ALL)""") + \
    """SELECT post_id_quote, currency, count(*) AS num_bids, any_value(num_parts) AS num_parts, any_value(split_cost) AS split_cost,
    min(cost) FILTER (parts = num_parts) AS single_cost,
    (arg_min(bid_id, (cost, bid_id)) FILTER (parts = num_parts)) AS single_bid
    FROM totals JOIN cheapest USING (post_id_quote, currency) GROUP BY post_id_quote, currency"""

BID_HISTORY = _with(LATEST, *BIDS, f"""own AS (SELECT b.post_id, b.manufacturer, b.post_date, b.is_chosen, {_int_text('s.agency')} AS agency
    FROM bids b LEFT JOIN project_sheets s ON s.post_id = b.project WHERE b.manufacturer IS NOT NULL AND b.post_date IS NOT NULL)""") + """
    SELECT a.post_id, a.manufacturer AS post_id_manuf, count(e.post_id) AS num_earlier, coalesce(sum(e.is_chosen), 0)::BIGINT AS num_earlier_won,
        100.0 * sum(e.is_chosen) / nullif(count(e.post_id), 0) AS success_rate,
        floor((epoch_us(a.post_date) - max(epoch_us(e.post_date))) / 86400000000)::BIGINT AS days_since_last,
        count(*) FILTER (WHERE e.agency = a.agency) AS num_earlier_agency
    FROM own a LEFT JOIN own e ON e.manufacturer = a.manufacturer AND e.post_date < a.post_date
    GROUP BY a.post_id, a.manufacturer, a.post_date"""

STREAM_DRAWING_STATUS = """WITH paths AS (
        SELECT regexp_extract(file_path, '^(.*[.]pdf-Results)/', 1) AS result_dir, regexp_extract(file_path, '^.*[.]pdf-Results/(.*)$', 1) AS rest, content
        FROM drawing_files),
    files AS (
        SELECT result_dir, rest, regexp_extract(rest, '^(Page[^/]*)/', 1) AS page, nullif(regexp_extract(rest, '^(Page[^/]*/Sheet[^/]*/Canvas[^/]*)/', 1), '') AS canvas,
            json_valid(content) AS valid FROM paths
        WHERE regexp_full_match(rest, 'Page[^/]*/(TitleBlock[.]json|Sheet[^/]*/Canvas[^/]*/(External_Dimensions|Sectional[^/]*/Measure)[.]json)')),
    counts AS (
        SELECT result_dir, count(*) AS num_files, count(DISTINCT page) AS num_pages, count(DISTINCT canvas) AS num_canvases,
            count(DISTINCT page) + count(DISTINCT canvas) - count(*) FILTER (WHERE rest NOT LIKE '%/Measure.json') AS num_missing,
            count(*) FILTER (WHERE NOT valid) AS num_unreadable FROM files GROUP BY result_dir)
    SELECT *, num_missing = 0 AND num_unreadable = 0 AS is_complete FROM counts"""

REFERENCE_SQL = {
    "current_attributes": CURRENT_ATTRIBUTES,
    "quote_table": QUOTE_TABLE,
    "bid_table": BID_TABLE,
    "part_table": PART_TABLE,
    "agency_table": AGENCY_TABLE,
    "clean_manufacturers": CLEAN_MANUFACTURERS,
    "clean_part_specs": CLEAN_PART_SPECS,
    "id_links": ID_LINKS,
    "user_entity_links": USER_ENTITY_LINKS,
    "vendor_status": VENDOR_STATUS,
    "enrich_quotes": ENRICH_QUOTES,
    "participation_counts": PARTICIPATION_COUNTS,
    "enrich_manufacturers": ENRICH_MANUFACTURERS,
    "project_part_totals": PROJECT_PART_TOTALS,
    "project_quote_counts": PROJECT_QUOTE_COUNTS,
    "approval_lead_time": APPROVAL_LEAD_TIME,
    "enrich_projects": ENRICH_PROJECTS,
    "standardize_countries": STANDARDIZE_COUNTRIES,
    "referenced_bid_ids": REFERENCED_BID_IDS,
    "projects_with_many_quotes": PROJECTS_WITH_MANY_QUOTES,
    "monthly_win_rate": MONTHLY_WIN_RATE,
    "monthly_project_funnel": MONTHLY_PROJECT_FUNNEL,
    "monthly_new_manufacturers": MONTHLY_NEW_MANUFACTURERS,
    "success_by_competition": SUCCESS_BY_COMPETITION,
    "monthly_bid_volume": MONTHLY_BID_VOLUME,
    "pooled_win_rate": POOLED_WIN_RATE,
    "win_rate_percentiles": WIN_RATE_PERCENTILES,
    "manufacturer_scorecard": MANUFACTURER_SCORECARD,
    "agency_scorecard": AGENCY_SCORECARD,
    "participation_histogram": PARTICIPATION_HISTOGRAM,
    "item_price_summary": ITEM_PRICE_SUMMARY,
    "price_line_stats": PRICE_LINE_STATS,
    "attach_prices": ATTACH_PRICES,
    "match_drawings": MATCH_DRAWINGS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "active_pairs": ACTIVE_PAIRS,
    "filter_capable_pairs": FILTER_CAPABLE_PAIRS,
    "relabel_incapable_pairs": RELABEL_INCAPABLE_PAIRS,
    "agency_manufacturer_bids": AGENCY_MANUFACTURER_BIDS,
    "top_manufacturers_per_agency": TOP_MANUFACTURERS_PER_AGENCY,
    "project_part_details": PROJECT_PART_DETAILS,
    "cross_features": CROSS_FEATURES,
    "label_score_matrix": LABEL_SCORE_MATRIX,
    "top_k_per_project": TOP_K_PER_PROJECT,
    "rank_for_project": RANK_FOR_PROJECT,
    "ranking_quality": RANKING_QUALITY,
    "roc_pr_curves": ROC_PR_CURVES,
    "score_distribution": SCORE_DISTRIBUTION,
    "prediction_summary": PREDICTION_SUMMARY,
    "recommendation_grid": RECOMMENDATION_GRID,
    "recommendations_export": RECOMMENDATIONS_EXPORT,
    "read_recommendations": READ_RECOMMENDATIONS,
    "lookup_recommendations": LOOKUP_RECOMMENDATIONS,
    "compare_rankings": COMPARE_RANKINGS,
    "scenario_domains": SCENARIO_DOMAINS,
    "reconcile_projects": RECONCILE_PROJECTS,
    "find_entity": FIND_ENTITY,
    "find_entity_in_index": FIND_ENTITY,
    "stream_current_attributes": CURRENT_ATTRIBUTES,
    "upsert_current_attributes": CURRENT_ATTRIBUTES,
    "bid_lines": BID_LINES,
    "bid_price_spread": BID_PRICE_SPREAD,
    "bid_response_time": BID_RESPONSE_TIME,
    "quote_outcome_by_agency": QUOTE_OUTCOME_BY_AGENCY,
    "manufacturer_response_summary": MANUFACTURER_RESPONSE_SUMMARY,
    "bid_vs_purchase_price": BID_VS_PURCHASE_PRICE,
    "award_options": AWARD_OPTIONS,
    "bid_history": BID_HISTORY,
    "stream_drawing_status": STREAM_DRAWING_STATUS,
}
