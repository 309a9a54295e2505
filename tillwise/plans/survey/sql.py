"""DuckDB reference queries for the questionnaire reports, used to validate the Spark plans."""

from tillwise.plans.sql_text import expand_template, build_null_propagating_aggs
from tillwise.plans.survey.questionnaire import FEE_COLS, QUESTION_COLS, USAGE_COLS
from tillwise.sources.tables import QUESTIONNAIRE_SCHEMA

_FIELDS = [field.split() for field in QUESTIONNAIRE_SCHEMA.split(",")]

_SPLIT_LINES = """
SELECT line_no, [trim(part, ' ' || chr(9)) FOR part IN string_split(raw_text, ';')] AS parts
FROM survey_lines WHERE trim(raw_text, ' ' || chr(9)) <> ''
"""


def _build_field_cast_sql(position: int, data_type: str) -> str:
    field_expr = f"parts[{position}]"
    if data_type == "string":
        return f"if({field_expr} IN ('', 'NA'), NULL, {field_expr})"
    pattern = "[+-]?[0-9]+(,[0-9]+)?" if data_type == "double" else "[+-]?[0-9]+"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast(replace({field_expr}, ',', '.') AS {data_type}), NULL)"


PARSED_LINES = f"""
SELECT {", ".join(f"{_build_field_cast_sql(position, data_type)} AS {name}" for position, (name, data_type) in enumerate(_FIELDS, 1))}
FROM ({_SPLIT_LINES})
"""

_NUMERIC_PARSE_ERRORS = " UNION ALL ".join(
    f"""
    SELECT line_no, '{name}', 'not_a_number', parts[{position}] FROM lines
    WHERE parts[{position}] NOT IN ('', 'NA') AND {_build_field_cast_sql(position, data_type)} IS NULL
    """
    for position, (name, data_type) in enumerate(_FIELDS, 1)
    if data_type != "string"
)

SURVEY_PARSE_PROBLEMS = f"""
WITH lines AS MATERIALIZED ({_SPLIT_LINES})
SELECT line_no, '*' AS field_name, 'field_count' AS problem, len(parts)::VARCHAR AS found
FROM lines WHERE len(parts) <> 34
UNION ALL SELECT line_no, 'respondent_id', 'no_id', NULL FROM lines WHERE parts[1] IN ('', 'NA')
UNION ALL {_NUMERIC_PARSE_ERRORS}
"""


def build_unpivot_answers_sql(relation: str) -> str:
    """Build SQL that unpivots `relation` to one row per response and answered question."""
    return f"""
    FROM (
        SELECT *, unnest({list(QUESTION_COLS)}) AS question, unnest([{expand_template("@", QUESTION_COLS)}]) AS answer FROM {relation}
    ) WHERE answer IS NOT NULL
    """


def _build_answer_counts_sql(relation: str) -> str:
    return f"""
    SELECT respondent_id, question, answer, count(*) AS n
    {build_unpivot_answers_sql(relation)} AND respondent_id IS NOT NULL GROUP BY ALL
    """


_DENSE_ANSWER_COUNTS = f"""
WITH tally AS ({_build_answer_counts_sql("survey_responses")})
SELECT respondent_id, question, answer, coalesce(n, 0) AS n0
FROM (SELECT DISTINCT respondent_id FROM survey_responses) respondents
JOIN (SELECT DISTINCT question, answer FROM tally) ON respondents.respondent_id IS NOT NULL
LEFT JOIN tally USING (respondent_id, question, answer)
"""

SURVEY_ANSWER_COUNTS = f"""
SELECT respondent_id, list(n0 ORDER BY list_position({list(QUESTION_COLS)}, question), answer) AS counts
FROM ({_DENSE_ANSWER_COUNTS}) GROUP BY respondent_id
"""

SURVEY_RESPONDENT_PROFILE = f"""
SELECT respondent_id, count(*) AS n_rows, counts, {build_null_propagating_aggs("sum", USAGE_COLS)}, {build_null_propagating_aggs("avg", FEE_COLS)}
FROM survey_responses JOIN ({SURVEY_ANSWER_COUNTS}) USING (respondent_id) GROUP BY respondent_id, counts
"""

SURVEY_CUSTOM_AGGREGATE = f"""
SELECT respondent_id, {build_null_propagating_aggs("median", USAGE_COLS)}, {build_null_propagating_aggs("max", FEE_COLS)}
FROM survey_responses WHERE respondent_id IS NOT NULL GROUP BY respondent_id
"""

SURVEY_NORMALIZE = f"""
SELECT *, coalesce((n0 - avg(n0) OVER entry) / nullif(stddev_samp(n0) OVER entry, 0), 0) AS n1,
       coalesce((n0 - min(n0) OVER entry) / nullif(max(n0) OVER entry - min(n0) OVER entry, 0), 0) AS n4
FROM ({_DENSE_ANSWER_COUNTS}) WINDOW entry AS (PARTITION BY question, answer)
"""

SURVEY_AGE_CROSSTAB = f"""
SELECT question, answer, count(*) FILTER (idade BETWEEN 18 AND 34) AS age_18_35,
       count(*) FILTER (idade BETWEEN 35 AND 59) AS age_35_60, count(*) FILTER (idade >= 60) AS age_60_up,
       count(*) FILTER (idade IS NULL OR idade < 18) AS no_band
{build_unpivot_answers_sql("survey_responses")} GROUP BY ALL
"""

SURVEY_WAVE_MERGE = f"""
FROM (
    SELECT *, 1 AS wave FROM ({_build_answer_counts_sql("survey_responses")})
    UNION ALL SELECT *, 2 FROM ({_build_answer_counts_sql(f"({PARSED_LINES})")})
) QUALIFY wave = max(wave) OVER (PARTITION BY respondent_id)
"""


def build_pairwise_distances_sql(group_col: str, prefix: str) -> str:
    """Build SQL for distances in mean usage and fees between `group_col` values, output as `<prefix>_a` and `<prefix>_b`."""
    return f"""
    WITH places AS (
        SELECT {group_col} AS place, [{expand_template("avg(@) FILTER (isfinite(@))", USAGE_COLS + FEE_COLS)}] AS point
        FROM survey_responses GROUP BY 1
    )
    SELECT {prefix}_a, {prefix}_b, list_count(squares)::INT AS used, sqrt(16 * list_avg(squares)) AS distance
    FROM (
        SELECT a.place AS {prefix}_a, b.place AS {prefix}_b,
               [pow(a.point[i] - b.point[i], 2) FOR i IN range(1, 17)] AS squares
        FROM places a JOIN places b ON a.place < b.place
    )
    """


SURVEY_CITY_DISTANCES = build_pairwise_distances_sql("cidade_vive", "town")

SURVEY_DISTANCE_DISTRIBUTION = f"""
WITH points AS MATERIALIZED (SELECT respondent_id, counts::DOUBLE[] AS point FROM ({SURVEY_ANSWER_COUNTS}))
SELECT squared, sqrt(squared) AS distance, count(*) AS pairs
FROM (
    SELECT pow(list_distance(a.point, b.point), 2)::BIGINT AS squared
    FROM points a JOIN points b ON a.respondent_id < b.respondent_id
) GROUP BY squared
"""

SURVEY_OPEN_CROSSTAB = """
SELECT town, answer, row_number() OVER (PARTITION BY town ORDER BY answer NULLS LAST)::INT AS column_no,
       (SELECT count(*) FROM survey_responses
        WHERE cidade_vive IS NOT DISTINCT FROM town AND p9 IS NOT DISTINCT FROM answer) AS n
FROM (SELECT DISTINCT cidade_vive AS town FROM survey_responses), (SELECT DISTINCT p9 AS answer FROM survey_responses)
"""
