"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Columns and rules are deliberately redefined here rather than imported from ``gridlake.schema``, so
that a bug in either definition causes a mismatch.
"""

ENTITY_NAMES = ("circuits", "races", "constructors", "drivers", "results", "sprints")

RESULT_KEY = "season, round, constructor_id, driver_id"
FACT_KEY = f"{RESULT_KEY}, session_type"
RAW_RESULT_KEY = "season, round, constructorId, driverId"
RESULT_KEY_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in RAW_RESULT_KEY.split(", ")
)
ORDER_BY_POINTS = "ORDER BY total_points DESC NULLS LAST, number_of_wins DESC"
MEASURES = """
    count(*) AS race_starts, sum(points) AS total_points,
    count(*) FILTER (finish_position = 1) AS number_of_wins,
    count(*) FILTER (finish_position IN (1, 2, 3)) AS number_of_podiums
"""


def render_per_entity(template: str, separator: str = " UNION ALL ") -> str:
    """Render ``template`` once per entity, replacing ``@`` with the entity name."""
    return separator.join(template.replace("@", name) for name in ENTITY_NAMES)


def load_order_cte(*tables: str) -> str:
    timestamps_query = " UNION ALL ".join(
        f"SELECT batch_id, ingestion_timestamp FROM {t}" for t in tables
    )
    return f"""load_order AS (
        SELECT batch_id, min(ingestion_timestamp) AS loaded_at,
               row_number() OVER (ORDER BY min(ingestion_timestamp), batch_id)::INT AS load_number
        FROM ({timestamps_query}) GROUP BY batch_id)"""


def _title_case_sql(expr: str) -> str:
    words = f"list_transform(string_split(lower({expr}), ' '), lambda w: upper(w[1:1]) || w[2:])"
    return f"array_to_string({words}, ' ')"


def _silver_ctes(
    entity: str, columns: str, key: str, valid_condition: str, tiebreakers: str
) -> str:
    """Build the CTEs that deduplicate an entity into silver.

    ``versions_<entity>`` keeps one row per key and batch. ``silver_<entity>`` keeps each key's row
    with the highest ``batch_id``.
    """
    sort_columns = [
        "delivery",
        *tiebreakers.split(", "),
        "ingestion_timestamp",
        "source_file",
    ]
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"""
    versions_{entity} AS (
        SELECT {columns}, ingestion_timestamp, source_file, batch_id
        FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place
              FROM rows_{entity} WHERE {valid_condition})
        QUALIFY place = min(place) OVER (PARTITION BY {key}, batch_id)),
    silver_{entity} AS (
        FROM versions_{entity} QUALIFY batch_id = max(batch_id) OVER (PARTITION BY {key}))"""


def _silver_session_ctes(entity: str) -> str:
    return _silver_ctes(
        entity,
        f"""season, round, constructorId AS constructor_id, driverId AS driver_id,
        date AS race_date, {_title_case_sql("raceName")} AS race_name, grid AS grid_position,
        laps AS completed_laps, number AS car_number, points, position AS finish_position,
        positionText AS finish_position_text, status""",
        RESULT_KEY,
        RESULT_KEY_NOT_NULL,
        "date, raceName, grid, laps, number, points, position, positionText, status",
    )


def _standings_cte(kind: str) -> str:
    return f"""{kind}_standings AS (
        SELECT *, rank() OVER (PARTITION BY season {ORDER_BY_POINTS})::INT AS standing
        FROM (SELECT season, {kind}_id, {kind}_name, nationality, {MEASURES}
              FROM facts JOIN silver_{kind}s USING ({kind}_id) GROUP BY ALL))"""


_SILVER_CTES = (
    _silver_ctes(
        "circuits",
        f"""circuitId AS circuit_id, {_title_case_sql("circuitName")} AS circuit_name, lat AS latitude,
        long AS longitude, {_title_case_sql("locality")} AS locality, country""",
        "circuit_id",
        "circuitId IS NOT NULL",
        "circuitName, lat, long, locality, country",
    ),
    _silver_ctes(
        "races",
        f"""season, round, {_title_case_sql("raceName")} AS race_name, date AS race_date,
        circuitId AS circuit_id""",
        "season, round",
        "season IS NOT NULL AND round IS NOT NULL AND circuitId IS NOT NULL",
        "raceName, date, circuitId",
    ),
    _silver_ctes(
        "constructors",
        f"""constructorId AS constructor_id, name AS constructor_name,
        {_title_case_sql("nationality")} AS nationality""",
        "constructor_id",
        "constructorId IS NOT NULL",
        "name, nationality",
    ),
    _silver_ctes(
        "drivers",
        f"""driverId AS driver_id,
        {_title_case_sql("concat_ws(' ', name.givenName, name.familyName)")} AS driver_name,
        dateOfBirth AS date_of_birth, {_title_case_sql("nationality")} AS nationality""",
        "driver_id",
        "driverId IS NOT NULL",
        "name IS NOT NULL, name.givenName, name.familyName, dateOfBirth, nationality",
    ),
    _silver_session_ctes("results"),
    _silver_session_ctes("sprints"),
)

# CTEs for silver, gold and the views. They read ``rows_<entity>``, which holds bronze rows with a
# ``delivery`` number. A later delivery of a batch takes precedence over an earlier one.
LAYER_CTES = f"""
    {", ".join(_SILVER_CTES)},
    facts AS (
        SELECT *, finish_position = 1 AS is_win, finish_position IN (1, 2, 3) AS is_podium,
               points > 0 AS has_points
        FROM (SELECT *, 'RACE' AS session_type FROM silver_results
              UNION ALL SELECT *, 'SPRINT' FROM silver_sprints)),
    dim_races AS (
        SELECT season, round, race_name, race_date, circuit_name, locality, country
        FROM silver_races JOIN silver_circuits USING (circuit_id)),
    dim_drivers AS (
        SELECT driver_id, driver_name, date_of_birth, nationality, m.region AS nationality_region
        FROM silver_drivers LEFT JOIN nationality_regions m USING (nationality)),
    dim_constructors AS (
        SELECT constructor_id, constructor_name, nationality, m.region AS nationality_region
        FROM silver_constructors LEFT JOIN nationality_regions m USING (nationality)),
    {_standings_cte("driver")},
    {_standings_cte("constructor")},
    standings AS (
        SELECT 'driver' AS kind, * RENAME (driver_id AS entity_id, driver_name AS entity_name)
        FROM driver_standings
        UNION ALL SELECT 'constructor', * FROM constructor_standings)"""


def build_layer_ctes(**rows: str) -> str:
    """Build the layer CTEs over the archive's history; ``rows`` overrides the source per entity."""
    history_queries = {
        name: f"SELECT *, 0 AS delivery FROM raw_{name}" for name in ENTITY_NAMES
    }
    source_ctes = (
        f"rows_{name} AS ({query})" for name, query in (history_queries | rows).items()
    )
    return ", ".join([*source_ctes, LAYER_CTES])


HISTORY_CTES = build_layer_ctes()

_ALLOWED_JSON_TYPES = {
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "DATE": "'VARCHAR'",
}
_TYPE_PATTERNS = {"INT": r"[+-]?\d+", "BIGINT": r"[+-]?\d+", "DATE": r"\d{4}-\d\d-\d\d"}
_NAME_STRUCT_TYPE = "STRUCT(givenName VARCHAR, familyName VARCHAR)"
_NAME_FIELDS = ("givenName", "familyName")


def _safe_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type not in _TYPE_PATTERNS:
        return f"try_cast({expr} AS {sql_type})"
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}'), try_cast({expr} AS {sql_type}), NULL)"


def _parsed_cte(
    entity: str, column_exprs: dict[str, str], error_conditions: list[str], source: str
) -> str:
    return f"""parsed_{entity} AS (
        SELECT {", ".join(f'{expr} AS "{name}"' for name, expr in column_exprs.items())},
               batch_id || '/' || file_name AS source_file, batch_id, record_no,
               coalesce({" OR ".join(error_conditions)}, false) AS is_malformed
        FROM {source} WHERE entity = '{entity}')"""


def _parsed_csv_cte(entity: str, **schema: str) -> str:
    raw_exprs = {
        name: f"nullif(cells[{index}], '')" for index, name in enumerate(schema, 1)
    }
    column_exprs = {
        name: _safe_cast_sql(raw_exprs[name], sql_type)
        for name, sql_type in schema.items()
    }
    error_conditions = [
        f"({raw_exprs[name]} IS NOT NULL AND {column_exprs[name]} IS NULL)"
        for name in schema
    ]
    return _parsed_cte(
        entity,
        column_exprs,
        [f"len(cells) != {len(schema)}", *error_conditions],
        "csv_records",
    )


def _parsed_json_cte(entity: str, **schema: str) -> str:
    column_exprs = {}
    error_conditions = ["object IS NULL"]
    for name, sql_type in schema.items():
        json_type = f"json_type(object, '$.{name}')"
        if sql_type == _NAME_STRUCT_TYPE:
            struct_fields = (
                f"{field}: (object ->> '$.{name}.{field}')" for field in _NAME_FIELDS
            )
            column_exprs[name] = (
                f"if({json_type} = 'OBJECT', {{{', '.join(struct_fields)}}}, NULL)"
            )
            error_conditions.append(f"{json_type} NOT IN ('NULL', 'OBJECT')")
            continue
        column_exprs[name] = _safe_cast_sql(f"(object ->> '$.{name}')", sql_type)
        if sql_type in _ALLOWED_JSON_TYPES:
            type_mismatch = f"{json_type} NOT IN ({_ALLOWED_JSON_TYPES[sql_type]}) OR {column_exprs[name]} IS NULL"
            error_conditions.append(f"({json_type} != 'NULL' AND ({type_mismatch}))")
    return _parsed_cte(entity, column_exprs, error_conditions, "json_records")


_SESSION_FIELD_TYPES = {
    "date": "DATE",
    "raceName": "TEXT",
    "round": "BIGINT",
    "season": "INT",
    "url": "TEXT",
    "constructorId": "TEXT",
    "driverId": "TEXT",
    "grid": "INT",
    "laps": "INT",
    "number": "INT",
    "points": "DOUBLE",
    "position": "INT",
    "positionText": "TEXT",
    "status": "TEXT",
}

_PARSED_CTES = (
    _parsed_csv_cte(
        "circuits",
        circuitId="TEXT",
        url="TEXT",
        circuitName="TEXT",
        lat="DOUBLE",
        long="DOUBLE",
        locality="TEXT",
        country="TEXT",
    ),
    _parsed_csv_cte(
        "races",
        season="INT",
        round="BIGINT",
        url="TEXT",
        raceName="TEXT",
        date="DATE",
        circuitId="TEXT",
    ),
    _parsed_json_cte(
        "constructors",
        constructorId="TEXT",
        name="TEXT",
        nationality="TEXT",
        url="TEXT",
    ),
    _parsed_json_cte(
        "drivers",
        driverId="TEXT",
        name=_NAME_STRUCT_TYPE,
        dateOfBirth="DATE",
        nationality="TEXT",
        url="TEXT",
    ),
    _parsed_json_cte("results", **_SESSION_FIELD_TYPES),
    _parsed_json_cte("sprints", **_SESSION_FIELD_TYPES),
)

_LOADED_CTE_TEMPLATE = """loaded_@ AS (
    SELECT * EXCLUDE (record_no, is_malformed) FROM parsed_@
    WHERE batch_id IN (SELECT batch_id FROM accepted WHERE entity = '@'))"""

# CTEs for the parsed landing records (``parsed_<entity>``), the validation result of each load
# (``loads``) and the rows from accepted loads (``loaded_<entity>``).
LANDING_CTES = rf"""
    lines AS (
        SELECT *, CASE WHEN starts_with(file_name, 'results_') THEN 'results'
                       WHEN starts_with(file_name, 'sprints_') THEN 'sprints'
                       WHEN file_name IN ('circuits.csv', 'races.csv', 'constructors.json',
                                          'drivers.json') THEN split_part(file_name, '.', 1)
                  END AS entity
        FROM landing_records),
    records AS (FROM lines WHERE regexp_matches(body, '\S')),
    csv_records AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
        FROM records WHERE entity IN ('circuits', 'races')),
    json_records AS (
        SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{{'), body, NULL) AS object
        FROM records WHERE entity NOT IN ('circuits', 'races')),
    {", ".join(_PARSED_CTES)},
    judged AS ({render_per_entity("SELECT record_no, is_malformed FROM parsed_@")}),
    loads AS (
        SELECT batch_id, entity, count(DISTINCT file_name) AS files, count(is_malformed) AS records,
               count(*) FILTER (is_malformed) AS malformed,
               min(record_no) FILTER (is_malformed) AS first_bad_record,
               CASE WHEN files = 0 THEN 'missing'
                    WHEN malformed > 0 AND entity != 'circuits' THEN 'malformed'
                    ELSE 'accepted' END AS verdict
        FROM (SELECT DISTINCT batch_id, unnest({list(ENTITY_NAMES)}) AS entity FROM lines)
        LEFT JOIN lines USING (batch_id, entity) LEFT JOIN judged USING (record_no)
        GROUP BY batch_id, entity),
    accepted AS (FROM loads WHERE verdict = 'accepted'),
    {render_per_entity(_LOADED_CTE_TEMPLATE, ", ")}"""

LEDGER_CTES = """
    states AS (
        SELECT batch_id, min(status) FILTER (status IN ('completed', 'in_progress')) AS state
        FROM batch_control GROUP BY batch_id),
    folders AS (
        SELECT name AS batch_id, state FROM landing_listing
        LEFT JOIN states ON name = states.batch_id WHERE is_dir),
    pending AS (SELECT batch_id FROM folders WHERE state IS NULL)"""


def build_post_load_ctes(
    batches_query: str, *, rebuilt: bool = False, with_history: bool = True
) -> str:
    """Build ``bronze_<entity>`` and the layer CTEs after loading the selected landing batches.

    Upserts retain rows that a redelivery overwrote in bronze; a ``rebuilt`` lake does not.
    """
    cte_template = f"""
    all_@ AS (
        SELECT *, 0 AS delivery, batch_id IN (
            SELECT batch_id FROM accepted SEMI JOIN processed USING (batch_id) WHERE entity = '@'
        ) AS is_replaced
        FROM raw_@ WHERE {with_history}
        UNION ALL BY NAME
        SELECT *, 1 AS delivery, false AS is_replaced
        FROM loaded_@ SEMI JOIN processed USING (batch_id)),
    bronze_@ AS (FROM all_@ WHERE NOT is_replaced),
    rows_@ AS (FROM {"bronze_@" if rebuilt else "all_@"})"""
    bronze_ctes = render_per_entity(cte_template, ", ")
    return f"{LANDING_CTES}, {LEDGER_CTES}, processed AS ({batches_query}), {bronze_ctes}, {LAYER_CTES}"
