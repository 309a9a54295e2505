"""DuckDB reference queries for the score reports, using textbook formulas to validate the Spark plans."""

KNOWN_OUTCOMES = """
SELECT *, bureau_score AS score FROM loan_outcomes
WHERE defaulted IN (0, 1) AND bureau_score BETWEEN 0 AND 1 AND isfinite(bureau_score)
"""

CONFUSION_MATRIX_EXPRS = """
count(*) FILTER (score > cutoff AND defaulted = 1) AS tp, count(*) FILTER (score > cutoff AND defaulted = 0) AS fp,
count(*) FILTER (score <= cutoff AND defaulted = 1) AS fn, count(*) FILTER (score <= cutoff AND defaulted = 0) AS tn
"""

OUTCOMES_AT_APPROVAL_CUTOFF = (
    f"SELECT *, 0.12::DOUBLE AS cutoff FROM ({KNOWN_OUTCOMES})"
)

OUTCOMES_AT_ALL_CUTOFFS = f"""
SELECT *, cuts / 100::DOUBLE AS cutoff FROM (SELECT *, unnest(range(101))::INT AS cuts FROM ({KNOWN_OUTCOMES}))
"""

LOG_LOSS_EXPR = (
    "avg(-ln(least(greatest(if(defaulted = 1, score, 1 - score), 1e-7), 1 - 1e-7)))"
)

PERCENTAGE_METRIC_EXPRS = """
100 * tn / nullif(tn + fn, 0) AS npv_pct, 100 * tn / nullif(tn + fp, 0) AS specificity_pct,
100 * tp / nullif(tp + fp, 0) AS precision_pct, 100 * tp / nullif(tp + fn, 0) AS recall_pct,
100 * (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy_pct
"""


def build_quality_metrics_sql(group_expr: str, source_sql: str = KNOWN_OUTCOMES) -> str:
    """Build SQL for mid-rank AUC, KS, log loss and approval metrics per `group_expr`, aliased as `grp`."""
    return f"""
    SELECT grp, count(*) AS n, count(*) FILTER (defaulted = 1) AS bad, n - bad AS good,
           (sum(mid_rank * defaulted) - bad * (bad + 1) / 2) / nullif(bad * good, 0) AS auc,
           max(lead) AS ks, max(abs(lead)) AS distance, {LOG_LOSS_EXPR} AS loss,
           avg((score <= 0.12)::INT) AS aprovacao, avg(defaulted) FILTER (score <= 0.12) AS inadimplencia
    FROM (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
               sum(defaulted) OVER downward / nullif(sum(defaulted) OVER whole, 0)
             - sum(1 - defaulted) OVER downward / nullif(sum(1 - defaulted) OVER whole, 0) AS lead
        FROM (SELECT {group_expr} AS grp, score, defaulted FROM ({source_sql}))
        WINDOW whole AS (PARTITION BY grp), upward AS (PARTITION BY grp ORDER BY score),
               downward AS (PARTITION BY grp ORDER BY score DESC)
    ) GROUP BY grp
    """


def build_roc_curve_sql(group_expr: str) -> str:
    """Build SQL for the ROC curve per `group_expr`, aliased as `grp`."""
    return f"""
    WITH steps AS (
        SELECT {group_expr} AS grp, score, sum(defaulted) AS bad, sum(1 - defaulted) AS good
        FROM ({KNOWN_OUTCOMES}) GROUP BY 1, 2
    )
    SELECT grp, row_number() OVER downward - 1 AS point, score AS threshold,
           (sum(bad) OVER downward)::BIGINT AS tp, (sum(good) OVER downward)::BIGINT AS fp,
           tp / nullif(sum(bad) OVER whole, 0) AS tpr, fp / nullif(sum(good) OVER whole, 0) AS fpr
    FROM (FROM steps UNION ALL SELECT DISTINCT grp, NULL, 0, 0 FROM steps)
    WINDOW whole AS (PARTITION BY grp), downward AS (PARTITION BY grp ORDER BY score DESC NULLS FIRST)
    """


def build_cutoff_sweep_sql(group_expr: str) -> str:
    """Build SQL for the eight metrics at every cutoff per `group_expr`, aliased as `grp`."""
    return f"""
    UNPIVOT (
        SELECT grp, cuts, (tp + tn) / n AS acc,
               (tp / n - s * p) / nullif(sqrt(p * s * (1 - s) * (1 - p)), 0) AS mcc,
               2 * prec * rec / nullif(prec + rec, 0) AS f1, 5 * prec * rec / nullif(4 * prec + rec, 0) AS f2,
               tn / nullif(tn + fp, 0) AS tnr, rec AS tpr,
               fn / nullif(fn + tn, 0) AS inadimplencia, (fn + tn) / n AS aprovacao
        FROM (
            SELECT {group_expr} AS grp, cuts, {CONFUSION_MATRIX_EXPRS}, count(*) AS n, (tp + fn) / n AS s, (tp + fp) / n AS p,
                   tp / nullif(tp + fp, 0) AS prec, tp / nullif(tp + fn, 0) AS rec
            FROM ({OUTCOMES_AT_ALL_CUTOFFS}) GROUP BY 1, 2
        )
    ) ON COLUMNS(* EXCLUDE (grp, cuts)) INTO NAME metrica VALUE valor
    """


def build_ks_test_sql(group_col: str) -> str:
    """Build SQL for the two-sample KS test per `group_col`, summing 2,000 series terms for the p-value."""
    return f"""
    SELECT grp AS {group_col}, bad, good, distance,
           CASE WHEN distance = 0 THEN 1 WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value
    FROM (
        SELECT *, 2 * list_sum([
            pow(-1, k - 1) * exp(-2 * k * k * distance * distance * bad * good / n) FOR k IN range(1, 2001)
        ]) AS tail
        FROM ({build_quality_metrics_sql(group_col)})
    )
    """


SCORE_ROC_CURVE = f"SELECT * EXCLUDE (grp) FROM ({build_roc_curve_sql('true')})"

SCORE_AUC_KS = f"SELECT bad, good, auc, ks FROM ({build_quality_metrics_sql('true')})"

SCORE_KS_TWO_SAMPLE = build_ks_test_sql("branch")

SCORE_MONTHLY_QUALITY = f"""
SELECT grp AS anomes, n, bad, auc, ks, aprovacao, inadimplencia FROM ({build_quality_metrics_sql("anomes")})
"""

SCORE_LOSS_ACCURACY = f"""
SELECT count(*) AS n, {LOG_LOSS_EXPR} AS loss, avg(((score > 0.12) = (defaulted = 1))::INT) AS acc_12
FROM ({KNOWN_OUTCOMES})
"""

SCORE_CUTOFF_REPORT = f"SELECT {CONFUSION_MATRIX_EXPRS}, {PERCENTAGE_METRIC_EXPRS} FROM ({OUTCOMES_AT_APPROVAL_CUTOFF})"

SCORE_CUTOFF_SWEEP = f"SELECT * EXCLUDE (grp) FROM ({build_cutoff_sweep_sql('true')})"

SCORE_BEST_CUTOFFS = f"""
WITH sweep AS ({SCORE_CUTOFF_SWEEP}), best AS (
    SELECT metrica, min(cuts) AS cuts, arg_min(valor, cuts) AS valor
    FROM (FROM sweep QUALIFY valor >= max(valor) OVER (PARTITION BY metrica) - 1e-12)
    WHERE metrica IN ('acc', 'mcc', 'f1', 'f2') GROUP BY metrica
)
SELECT *, (SELECT valor FROM sweep WHERE cuts = best.cuts AND metrica = 'aprovacao') AS aprovacao,
       (SELECT valor FROM sweep WHERE cuts = best.cuts AND metrica = 'inadimplencia') AS inadimplencia
FROM best
"""

SCORE_BRANCH_CUTOFFS = f"""
SELECT branch, max(n) AS n, max(cuts) FILTER (qualifies) AS cuts,
       arg_max(fn + tn, cuts) FILTER (qualifies) AS approved, arg_max(fn, cuts) FILTER (qualifies) AS approved_bad
FROM (
    SELECT branch, cuts, count(*) AS n, {CONFUSION_MATRIX_EXPRS}, fn + tn > 0 AND 20 * fn <= fn + tn AS qualifies
    FROM ({OUTCOMES_AT_ALL_CUTOFFS}) GROUP BY branch, cuts
) GROUP BY branch
"""

SCORE_RISK_RANKING = """
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, loan_id) AS ranking
FROM (
    SELECT DISTINCT loan_id,
           CASE WHEN bureau_score BETWEEN 0 AND 1 AND isfinite(bureau_score) THEN bureau_score END AS score
    FROM loan_outcomes
)
"""
