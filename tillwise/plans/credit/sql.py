"""DuckDB reference SQL for the credit reports, including model inference, used to validate the Spark plans."""

from tillwise.plans.scores.sql import build_quality_metrics_sql
from tillwise.plans.sql_text import expand_template

COUNT_COLUMNS = ["variavel_inquiries", "variavel_arrears", "variavel_cards"]
AMOUNT_COLUMNS = ["vlr_income", "vlr_debt", "vlr_savings"]
OPTIONAL_COLUMNS = ["age", "utilization", "balance_trend", "form_version", "old_rating"]
NUMERIC_COLUMNS = [
    *COUNT_COLUMNS,
    *AMOUNT_COLUMNS,
    "var_grade",
    "var_tenure",
    *OPTIONAL_COLUMNS,
]
DATA_COLUMNS = [
    "person_id",
    "anomes",
    "defaulted",
    "categorica1",
    "categorica2",
    *NUMERIC_COLUMNS,
]

APPLICANTS = f"""
SELECT * REPLACE ({expand_template("if(isfinite(@), @, NULL) AS @", NUMERIC_COLUMNS)})
FROM (SELECT 'train' AS origin, * FROM credit_train UNION ALL SELECT 'test', * FROM credit_test)
"""

ZERO_FILLED = f"SELECT * REPLACE ({expand_template('coalesce(@, 0) AS @', COUNT_COLUMNS + AMOUNT_COLUMNS)}) FROM ({APPLICANTS})"

COMPLETE_ROWS = (
    f"FROM ({ZERO_FILLED}) WHERE var_grade IS NOT NULL AND var_tenure IS NOT NULL"
)

_UNPIVOT_NUMERIC = f"unnest({NUMERIC_COLUMNS}) AS name, unnest([{expand_template('@', NUMERIC_COLUMNS)}]) AS x"

_UNPIVOT_CATEGORICAL = """
unnest(['categorica1', 'categorica2']) AS column_name,
unnest([coalesce(categorica1, 'NA'), coalesce(categorica2, 'NA')]) AS category
"""

_LEVEL_NAMES = f"""
SELECT list(DISTINCT column_name || '_' || category ORDER BY column_name || '_' || category)
FROM (SELECT {_UNPIVOT_CATEGORICAL} FROM credit_train)
"""

_ONE_HOT_FLAGS = """[
    (level IN ('categorica1_' || coalesce(categorica1, 'NA'), 'categorica2_' || coalesce(categorica2, 'NA')))::INT
    FOR level IN levels
]"""

CREDIT_CLASS_BALANCE = f"""
SELECT origin, count(*) FILTER (defaulted = 0) AS good, count(*) FILTER (defaulted = 1) AS bad,
       count(*) - good - bad AS unlabelled, bad / nullif(good + bad, 0) AS bad_share,
       CASE WHEN good > 0 THEN least(1, (1 / 0.15 - 1) * bad / good) END AS keep_rate
FROM ({APPLICANTS}) GROUP BY origin
"""

CREDIT_UNDERSAMPLE = f"""
SELECT row_id, person_id, anomes, defaulted FROM credit_train
WHERE defaulted = 1 OR defaulted = 0 AND ('0x' || left(md5(row_id || ':0'), 8))::BIGINT / 4294967296
    < (SELECT keep_rate FROM ({CREDIT_CLASS_BALANCE}) WHERE origin = 'train')
"""

CREDIT_ONE_HOT = f"""
SELECT origin, row_id, {_ONE_HOT_FLAGS} AS flags FROM (SELECT *, ({_LEVEL_NAMES}) AS levels FROM ({APPLICANTS}))
"""

CREDIT_LEVEL_AUDIT = f"""
SELECT column_name, category,
       count(*) FILTER (origin = 'train') AS train_rows, count(*) FILTER (origin = 'test') AS test_rows,
       if(count(DISTINCT origin) = 2, 'both', min(origin) || '_only') AS seen_in
FROM (SELECT origin, {_UNPIVOT_CATEGORICAL} FROM ({APPLICANTS})) GROUP BY column_name, category
"""

CREDIT_MISSING_RULES = (
    f"SELECT origin, row_id, {expand_template('@', NUMERIC_COLUMNS)} {COMPLETE_ROWS}"
)

CREDIT_MISSING_SHARE = f"""
SELECT origin, stage, count(*) AS n_rows, 18 * n_rows - ({expand_template("count(@)", DATA_COLUMNS, " + ")}) AS missing_cells,
       missing_cells / (18 * n_rows) AS missing_share
FROM (
    SELECT 'raw' AS stage, * FROM ({APPLICANTS})
    UNION ALL SELECT 'zero_filled', * FROM ({ZERO_FILLED})
    UNION ALL SELECT 'required_present', * {COMPLETE_ROWS}
) GROUP BY origin, stage
"""

CREDIT_COLUMN_SCREEN = f"""
SELECT origin, name AS column_name, count(x) AS n_present, avg(x) AS mean,
       var_samp(x) AS variance, stddev_samp(x) AS deviation,
       bool_or(origin = 'train' AND count(DISTINCT x) > 1) OVER (PARTITION BY name) AS keep
FROM (SELECT origin, {_UNPIVOT_NUMERIC} FROM ({APPLICANTS})) GROUP BY origin, name
"""


def _build_imputation_sql(train_filter: str = "true") -> str:
    imputed_columns = expand_template(
        "coalesce(@, avg(@) OVER (PARTITION BY defaulted), 0) AS @", OPTIONAL_COLUMNS
    )
    return f"SELECT * REPLACE ({imputed_columns}) {COMPLETE_ROWS} AND origin = 'train' AND defaulted IN (0, 1) AND {train_filter}"


def _build_feature_z_scores_sql(train_filter: str = "true") -> str:
    """Build SQL for z-scores per applicant and feature, using both per-split and training statistics.

    Features that are constant in the training set are dropped.
    """
    return f"""
    SELECT *, coalesce((x - avg(x) OVER own) / nullif(stddev_samp(x) OVER own, 0), 0) AS own_z,
           coalesce((x - avg(trained) OVER shared) / stddev_samp(trained) OVER shared, 0) AS trained_z
    FROM (
        SELECT *, if(origin = 'train', x, NULL) AS trained FROM (
            SELECT origin, row_id, defaulted, unnest({NUMERIC_COLUMNS} || levels) AS name,
                   unnest(range({len(NUMERIC_COLUMNS)} + len(levels))) AS slot,
                   unnest([{expand_template("@", NUMERIC_COLUMNS)}] || {_ONE_HOT_FLAGS}::DOUBLE[]) AS x
            FROM (
                SELECT *, ({_LEVEL_NAMES}) AS levels
                FROM ({_build_imputation_sql(train_filter)} UNION ALL {COMPLETE_ROWS} AND origin = 'test')
            )
        )
    )
    WINDOW own AS (PARTITION BY origin, name), shared AS (PARTITION BY name)
    QUALIFY stddev_samp(trained) OVER shared > 1e-12
    """


CREDIT_CLASS_MEAN_IMPUTE = f"SELECT row_id, defaulted, {expand_template('@', OPTIONAL_COLUMNS)} FROM ({_build_imputation_sql()})"

CREDIT_FEATURE_MATRIX = f"""
SELECT origin, row_id, defaulted, list(own_z ORDER BY slot) AS features FROM ({_build_feature_z_scores_sql()}) GROUP BY ALL
"""

CREDIT_BALANCED_TRAINING_SET = f"""
SELECT row_id, defaulted, list(own_z ORDER BY slot) AS features
FROM ({_build_feature_z_scores_sql(f"row_id IN (SELECT row_id FROM ({CREDIT_UNDERSAMPLE}))")})
WHERE origin = 'train' GROUP BY ALL
"""

CREDIT_HOLDOUT_FEATURES = f"""
SELECT row_id, name AS feature, trained_z AS z FROM ({_build_feature_z_scores_sql()}) WHERE origin = 'test'
"""


def build_scoring_sql(vectors_sql: str) -> str:
    """Build forward-pass SQL that replaces `v` in `vectors_sql` with the pretrained model's output `prob`."""
    for layer in (1, 2, 3, 4):
        activation = "1 / (1 + exp(-(@)))" if layer == 4 else "greatest(0, @)"
        output_expr = activation.replace("@", "bias + list_dot_product(v, weights)")
        vectors_sql = f"""
        SELECT cases.* EXCLUDE (v), list({output_expr} ORDER BY neuron) AS v
        FROM ({vectors_sql}) cases
        JOIN (SELECT * REPLACE (weights::DOUBLE[] AS weights) FROM net_weights) ON net = 'credit' AND layer = {layer}
        GROUP BY ALL
        """
    return f"SELECT * EXCLUDE (v), v[1] AS prob FROM ({vectors_sql})"


def build_network_inputs_sql(source_sql: str) -> str:
    """Build SQL for the pretrained model's standardized input vector `v` for each row of `source_sql`."""
    return f"""
    SELECT origin, row_id, person_id, anomes, defaulted, list((coalesce(CASE source_column
               {expand_template("WHEN '@' THEN (@ IS NOT DISTINCT FROM category)::INT", ["categorica1", "categorica2"], " ")}
               {expand_template("WHEN '@' THEN @", NUMERIC_COLUMNS, " ")}
           END, centre) - centre) / spread ORDER BY slot) AS v
    FROM ({source_sql}) JOIN net_inputs ON slot >= 0 GROUP BY ALL
    """


TEST_SCORES = build_scoring_sql(
    build_network_inputs_sql(f"{COMPLETE_ROWS} AND origin = 'test'")
)

ALL_SCORES = build_scoring_sql(build_network_inputs_sql(COMPLETE_ROWS))

CREDIT_BATCH_SCORES = f"""
SELECT row_id, person_id, anomes, prob AS prev_prob, prob <= 0.12 AS approved FROM ({TEST_SCORES})
"""

_SCORES_BY_PERIOD = f"""
SELECT unnest([anomes::VARCHAR, 'all']) AS period, prob AS score, defaulted
FROM ({TEST_SCORES}) WHERE defaulted IN (0, 1)
"""

CREDIT_NETWORK_VALIDATION = f"""
SELECT grp AS period, n, bad, auc, ks, loss, aprovacao AS approval_rate
FROM ({build_quality_metrics_sql("period", _SCORES_BY_PERIOD)}) WHERE grp IS NOT NULL
"""

CREDIT_SCORE_UPSERT = f"""
SELECT person_id, origin, row_id, anomes, prob AS prev_prob FROM ({ALL_SCORES})
WHERE person_id IS NOT NULL AND anomes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY anomes DESC, origin = 'test' DESC, row_id DESC) = 1
"""

_PROBES = "SELECT feature, slot, unnest([-1, 1]) AS side, (SELECT count(*) FROM net_inputs) AS width FROM net_inputs"

_SINGLE_PROBES = f"""
SELECT feature, slot, side, [if(i = slot, side, 0)::DOUBLE FOR i IN range(width)] AS v FROM ({_PROBES})
"""

CREDIT_FEATURE_SENSITIVITY = f"""
SELECT feature AS variavel, max(prob) FILTER (side = -1) AS prob_inf, max(prob) FILTER (side = 1) AS prob_sup,
       abs(prob_sup - prob_inf) AS amp_prob, row_number() OVER (ORDER BY amp_prob DESC, slot)::INT AS ranking
FROM ({build_scoring_sql(_SINGLE_PROBES)}) GROUP BY feature, slot
"""

_PAIR_PROBES = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, 2 * a.side + b.side AS corner,
       [CASE i WHEN a.slot THEN a.side WHEN b.slot THEN b.side ELSE 0 END::DOUBLE FOR i IN range(a.width)] AS v
FROM ({_PROBES}) a JOIN ({_PROBES}) b ON a.slot < b.slot
"""

CREDIT_PAIR_SENSITIVITY = f"""
SELECT feature_a, feature_b,
       max(prob) FILTER (corner = -3) AS p_low_low, max(prob) FILTER (corner = -1) AS p_low_high,
       max(prob) FILTER (corner = 1) AS p_high_low, max(prob) FILTER (corner = 3) AS p_high_high,
       max(prob) - min(prob) AS amp_prob
FROM ({build_scoring_sql(_PAIR_PROBES)}) GROUP BY ALL
"""

CREDIT_INPUT_DRIFT = f"""
WITH figures AS (SELECT origin, anomes, {_UNPIVOT_NUMERIC} FROM ({APPLICANTS})),
ranks AS (
    SELECT name, x, count(*) OVER (PARTITION BY name ORDER BY x) AS up_to, count(*) OVER (PARTITION BY name) AS total
    FROM figures WHERE origin = 'train' AND x IS NOT NULL
),
edges AS (SELECT name, min(x) AS edge FROM ranks, range(1, 10) AS t(k) WHERE 10 * up_to >= k * total GROUP BY name, k),
cells AS (
    SELECT origin, anomes, name,
           if(x IS NULL, '', (SELECT count(*) FROM edges WHERE edges.name = figures.name AND edge < x)::TEXT) AS bin
    FROM figures
    UNION ALL
    SELECT origin, anomes, unnest(['categorica1', 'categorica2']),
           coalesce('=' || unnest([categorica1, categorica2]), '')
    FROM ({APPLICANTS})
),
periods AS (
    SELECT anomes::TEXT AS period, count(*) AS n FROM credit_test WHERE anomes IS NOT NULL GROUP BY anomes
    UNION ALL SELECT 'all', count(*) FROM credit_test
),
shares AS (
    SELECT name, period, n,
           greatest(count(*) FILTER (origin = 'test' AND period IN ('all', anomes::TEXT)) / n, 0.0001) AS p,
           greatest(count(*) FILTER (origin = 'train') / (SELECT count(*) FROM credit_train), 0.0001) AS q
    FROM cells, periods GROUP BY name, period, n, bin
)
SELECT name AS column_name, period, n, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY name, period, n
"""
