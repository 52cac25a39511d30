"""DuckDB SQL reference queries for :mod:`penumbra.plans.preparation`."""

from __future__ import annotations

from penumbra.plans.common_sql import (
    PARTIAL_DISTANCE,
    score_pairs_sql,
    cte_query,
    stored,
    is_valid_vector,
)


def split_fields_sql(table: str, separator: str) -> str:
    """Build SQL that splits each line of a table into ``fields``, dropping trailing empty ones."""
    return f"""
    SELECT * EXCLUDE (parts), CASE WHEN line_text = '' THEN [''] ELSE
        parts[:list_max(list_transform(parts, lambda part, i: if(part = '', 0, i)))] END AS fields
    FROM (SELECT *, regexp_split_to_array(line_text, {separator}) AS parts FROM {table})"""


def parse_tokens_sql(lines: str) -> str:
    """Build SQL for one row per field with its ``kind`` and ``feature``, parsed as a Java double."""
    hex_pattern = (
        r"^([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)[fFdD]?$"
    )
    return rf"""
    SELECT line_id, field_no, if(isfinite(parsed), parsed, NULL) AS feature, CASE
        WHEN token = '' THEN 'empty' WHEN is_word THEN 'word' WHEN isfinite(parsed) THEN 'number'
        WHEN parsed IS NOT NULL THEN 'non_finite' ELSE 'bad' END AS kind
    FROM (
        SELECT *, CASE WHEN token = '' OR is_word THEN 0
            WHEN regexp_full_match(bare, '[+-]?(NaN|Infinity)') THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?')
                THEN coalesce(try_cast(rtrim(bare, 'fFdD') AS DOUBLE), 'Infinity'::DOUBLE)
            WHEN hex.whole || hex.part <> '' THEN (hex.sign || '1')::INT
                * ('0x' || hex.whole || hex.part)::BIGINT
                * pow(2, hex.power::INT - 4 * length(hex.part)) END AS parsed
        FROM (
            SELECT *, regexp_full_match(token, '[a-zA-Z]+\.?') AS is_word,
                regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare,
                regexp_extract(bare, '{hex_pattern}', ['sign', 'whole', 'part', 'power']) AS hex
            FROM (
                SELECT line_id, (generate_subscripts(fields, 1) - 1)::INT AS field_no,
                    unnest(fields) AS token
                FROM {lines})))"""


def format_vector_sql(vector_col: str) -> str:
    """Build SQL that formats a vector as a comma-separated line with Java's number formatting."""
    digits = r"trim(regexp_replace(abs(x)::VARCHAR, 'e.*|\.', '', 'g'), '0')"
    return f"""array_to_string(list_transform({vector_col}, lambda x: CASE
        WHEN isnan(x) THEN 'NaN'
        WHEN isinf(x) THEN if(x < 0, '-Infinity', 'Infinity')
        WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
        ELSE if(x < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || split_part(printf('%.14e', x), 'e', 2)::INT END), ',')"""


SPLIT_FIELDS = cte_query(
    """
    SELECT line_id, (generate_subscripts(fields, 1) - 1)::INT AS field_no, unnest(fields) AS token
    FROM lines""",
    lines=split_fields_sql("import_lines", "sep_pattern"),
)

COERCE_FEATURES = cte_query(
    "SELECT line_id, field_no, kind, feature FROM tokens",
    lines=split_fields_sql("point_lines", "','"),
    tokens=parse_tokens_sql("lines"),
)

VALIDATE_POINTS = f"""
SELECT point_id, expected_dims, coalesce(len(features), 0)::INT AS n_dims, CASE
    WHEN n_dims = 0 THEN 'empty' WHEN n_dims <> expected_dims THEN 'dimension'
    WHEN list_count(features) < n_dims THEN 'bad_token'
    WHEN NOT {is_valid_vector("features")} THEN 'non_finite' END AS error
FROM points,
    (SELECT arg_min(len(features), point_id)::INT AS expected_dims FROM points WHERE features <> [])
"""

FEATURE_PROFILE = """
SELECT dim, count(*) - count(raw) AS n_null, count(raw) - count(x) AS n_non_finite,
    count(x) AS n_finite, count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    list_sort(list(x))[(count(x) + 1) // 2] AS median_value
FROM (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM (
        SELECT (generate_subscripts(features, 1) - 1)::INT AS dim, unnest(features) AS raw
        FROM points WHERE len(features) = 6))
GROUP BY dim
"""

FORMAT_POINTS = f"""
SELECT point_id, CASE WHEN len(features) > 0 AND list_count(features) = len(features)
    THEN {format_vector_sql("features")} END AS line_text
FROM points
"""

ADD_VECTORS = f"""
SELECT point_id, (generate_subscripts(features, 1) - 1)::INT AS dim,
    unnest(features) + unnest(correction) AS coord
FROM points JOIN point_sources USING (source_id)
WHERE {is_valid_vector("features")} AND {is_valid_vector("correction")} AND len(features) = len(correction)
"""

SCALE_VECTORS = f"""
SELECT point_id, (generate_subscripts(features, 1) - 1)::INT AS dim,
    unnest(features) * weight AS coord
FROM points WHERE {is_valid_vector("features")} AND isfinite(weight)
"""

VECTOR_DISTANCES = f"""
SELECT change_id, point_id, CASE WHEN error IS NULL
    THEN sqrt(list_sum(list_transform(given, lambda x, i: pow(x - kept[i], 2)))) END distance, error
FROM (
    SELECT DISTINCT change_id, point_id, c.features AS given, p.features AS kept, CASE
        WHEN NOT ({is_valid_vector("c.features")} AND {is_valid_vector("p.features")}) THEN 'unusable'
        WHEN len(c.features) <> len(p.features) THEN 'dimension' END AS error
    FROM point_changes c JOIN points p USING (point_id) WHERE NOT is_delete)
"""

IMPUTE_MISSING_FEATURES = cte_query(
    """
    SELECT point_id, dim, n_known, sum(w * coord) / sum(w) AS imputed
    FROM (
        SELECT point_id, list_count(features)::INT AS n_known, pow(membership, m) AS w,
            (generate_subscripts(center, 1) - 1)::INT AS dim, unnest(center) AS coord,
            unnest(features) AS x
        FROM pairs)
    WHERE x IS NULL GROUP BY ALL""",
    valid="""
    SELECT * FROM points WHERE len(features) = 6 AND list_count(features) BETWEEN 1 AND 5
        AND list_filter(features, lambda x: NOT isfinite(x)) = []""",
    centers=stored("live", m=2),
    pairs=score_pairs_sql(distance=PARTIAL_DISTANCE),
)
