"""Unoptimized DuckDB reference queries for the retention reports, used to validate the Spark plans."""

COHORT_ACCOUNTS = """
SELECT * FROM (
    SELECT strftime(a.opened_on, '%Y%m') AS cohort, a.account_id, a.branch, a.person_id, c.closed_on,
           date_diff('day', a.born_on, coalesce(c.closed_on, DATE '2017-04-30')) / 365::DOUBLE AS age,
           p.population
    FROM bank_accounts a
    LEFT JOIN account_closures c ON c.account_id = a.account_id AND c.branch = a.branch
    JOIN unit_population p ON p.branch = a.branch AND p.unit = left(a.unit_code, 2)
    WHERE a.person_type = 1 AND a.opened_on BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'
)
WHERE isfinite(population) AND age > 18
  AND (closed_on IS NULL OR strftime(closed_on, '%Y%m') BETWEEN cohort AND '201704')
"""

_CLOSURE_MONTH_EXPR = (
    "CASE WHEN count(closed_on) = count(*) THEN strftime(max(closed_on), '%Y%m') END"
)

STUDY_MONTHS = """
SELECT strftime(day, '%Y%m') AS month
FROM generate_series(DATE '2012-01-01', DATE '2017-04-30', INTERVAL 1 MONTH) days(day)
"""

COHORT_MEMBERS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cohort, person_id ORDER BY account_id, branch, closed_on NULLS FIRST, age, population
    ) AS place
    FROM ({COHORT_ACCOUNTS})
), persons AS (
    SELECT cohort, person_id, {_CLOSURE_MONTH_EXPR} AS closed_month,
           max(age) FILTER (place = 1) AS age, max(population) FILTER (place = 1) AS population
    FROM ranked GROUP BY cohort, person_id
)
SELECT cohort, person_id, closed_month,
       CASE WHEN age < 25 THEN '18-25 anos' WHEN age < 50 THEN '25-50 anos' ELSE '50-100 anos' END AS age_band,
       CASE WHEN population < 400000 THEN '0-400k hab' ELSE '400k-12M hab' END AS pop_band
FROM persons
"""

COHORT_RETENTION = f"""
SELECT cohort, age_band, pop_band, month,
       row_number() OVER (PARTITION BY cohort, age_band, pop_band ORDER BY month)::INT AS num_mes,
       members, closed, closed_total, members - closed_total AS active,
       (members - closed_total) / members AS active_share
FROM (
    SELECT cohort, age_band, pop_band, month, count(*) AS members,
           count(*) FILTER (closed_month = month) AS closed,
           count(*) FILTER (closed_month <= month) AS closed_total
    FROM ({COHORT_MEMBERS}) JOIN ({STUDY_MONTHS}) ON month >= cohort
    GROUP BY ALL
)
"""

RETENTION_CURVE = f"""
SELECT age_band || ' :: ' || pop_band AS grupo, num_mes, 100 * avg(active_share) AS med_perc_ativos
FROM ({COHORT_RETENTION})
GROUP BY age_band, pop_band, num_mes
QUALIFY num_mes < max(num_mes) OVER ()
"""

RETENTION_BY_BRANCH = f"""
WITH persons AS (
    SELECT cohort, branch, {_CLOSURE_MONTH_EXPR} AS closed_month
    FROM ({COHORT_ACCOUNTS}) GROUP BY cohort, branch, person_id
), monthly AS (
    SELECT branch, row_number() OVER (PARTITION BY cohort, branch ORDER BY month)::INT AS num_mes,
           count(*) AS size, count(*) FILTER (closed_month IS NULL OR closed_month > month) AS active
    FROM persons JOIN ({STUDY_MONTHS}) ON month >= cohort
    GROUP BY cohort, branch, month
)
SELECT branch, num_mes, count(*) AS cohorts, sum(size)::BIGINT AS members,
       100 * avg(active / size) AS mean_pct, 100 * sum(active) / sum(size) AS pooled_pct
FROM monthly GROUP BY branch, num_mes
QUALIFY num_mes < max(num_mes) OVER ()
"""

_MARCH_RETENTION = (
    COHORT_RETENTION.replace("2017-04-30", "2017-03-31")
    .replace("201704", "201703")
    .replace(
        "account_closures",
        "(FROM account_closures WHERE loaded_at < TIMESTAMP '2017-04-01')",
    )
)

RETENTION_MONTH_REFRESH = f"""
SELECT april.*,
       CASE WHEN march.members IS NULL THEN 'inserted'
            WHEN (april.members, april.closed, april.closed_total)
              <> (march.members, march.closed, march.closed_total) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({COHORT_RETENTION}) april
LEFT JOIN ({_MARCH_RETENTION}) march USING (cohort, age_band, pop_band, month)
"""

COHORT_BRANCH_COUNTS = (
    f"SELECT cohort, branch, count(*) AS qtde FROM ({COHORT_ACCOUNTS}) GROUP BY ALL"
)

COHORT_DISTINCT_PERSONS = f"""
SELECT month AS cohort, count(account_id) AS n_rows,
       count(DISTINCT account_id || '/' || branch) AS accounts, count(DISTINCT person_id) AS persons
FROM ({STUDY_MONTHS}) LEFT JOIN ({COHORT_ACCOUNTS}) accepted ON accepted.cohort = month
WHERE month <= '201512' GROUP BY month
"""

COHORT_EXCLUSION_AUDIT = """
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS place, * FROM bank_accounts),
paired AS (
    SELECT a.*, p.population,
           c.closed_on IS NULL
               OR c.closed_on BETWEEN date_trunc('month', a.opened_on) AND DATE '2017-04-30' AS in_period,
           date_diff('day', a.born_on, coalesce(c.closed_on, DATE '2017-04-30')) / 365::DOUBLE AS age
    FROM numbered a
    LEFT JOIN account_closures c ON c.account_id = a.account_id AND c.branch = a.branch
    LEFT JOIN unit_population p
        ON p.branch = a.branch AND p.unit = left(a.unit_code, 2) AND isfinite(p.population)
), screened AS (
    SELECT branch,
           CASE WHEN person_type IS DISTINCT FROM 1 THEN 'not_individual'
                WHEN opened_on IS NULL OR year(opened_on) NOT BETWEEN 2012 AND 2015 THEN 'outside_cohorts'
                WHEN NOT bool_or(in_period) THEN 'closed_outside'
                WHEN count(population) = 0 THEN 'no_population'
                WHEN born_on IS NULL THEN 'no_birth_date'
                WHEN NOT bool_or(in_period AND age > 18) THEN 'too_young'
                ELSE 'kept' END AS reason
    FROM paired GROUP BY place, branch, person_type, opened_on, born_on
)
SELECT branch, reason, count(*) AS n FROM screened GROUP BY ALL
"""

CLOSURE_MATCH_AUDIT = """
WITH closures AS (
    SELECT account_id, branch, count(*) OVER (PARTITION BY account_id, branch) AS copies FROM account_closures
)
SELECT coalesce(a.branch, c.branch) AS branch, count(DISTINCT a.account_id) AS accounts,
       count(DISTINCT a.account_id) FILTER (c.copies IS NULL) AS unclosed,
       count(DISTINCT a.account_id) FILTER (c.copies > 1) AS multi_closed,
       count(*) FILTER (a.account_id IS NULL) AS orphan_closures, count(a.account_id) AS paired_rows
FROM bank_accounts a FULL JOIN closures c ON c.account_id = a.account_id AND c.branch = a.branch
GROUP BY 1
"""
