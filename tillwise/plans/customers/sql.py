"""DuckDB reference SQL for the customer reports, used to validate the Spark plans."""

from tillwise.plans.retention.sql import STUDY_MONTHS

BRANCH_MONTHLY_FLOW = f"""
WITH openings AS (
    SELECT account_id, branch, min(opened_on) AS opened_on
    FROM bank_accounts WHERE opened_on IS NOT NULL GROUP BY ALL
), lifetimes AS (
    SELECT a.branch, strftime(a.opened_on, '%Y%m') AS opens, strftime(max(c.closed_on), '%Y%m') AS closes
    FROM openings a LEFT JOIN account_closures c
        ON c.account_id = a.account_id AND c.branch = a.branch AND c.closed_on >= a.opened_on
    GROUP BY a.account_id, a.branch, a.opened_on
)
SELECT branch, month, count(*) FILTER (opens = month) AS opened, count(*) FILTER (closes = month) AS closed,
       count(*) FILTER (opens <= month AND (closes IS NULL OR closes > month)) AS open_accounts
FROM (SELECT *, unnest((SELECT list(month) FROM ({STUDY_MONTHS}))) AS month FROM lifetimes)
GROUP BY ALL
"""

PERSON_OVERVIEW = """
WITH held AS (
    SELECT person_id, count(DISTINCT (account_id, branch)) AS accounts, min(opened_on) AS first_opened_on
    FROM bank_accounts GROUP BY ALL
), applied AS (
    SELECT person_id, count(*) AS applications
    FROM (FROM credit_train UNION ALL BY NAME FROM credit_test) GROUP BY ALL
), lent AS (
    SELECT person_id, count(DISTINCT loan_id) AS loans,
           count(DISTINCT loan_id) FILTER (defaulted = 1) AS bad_loans
    FROM loan_outcomes GROUP BY ALL
)
SELECT *, accounts IS NOT NULL AND applications IS NOT NULL AND loans IS NOT NULL AS in_all
FROM held FULL JOIN applied USING (person_id) FULL JOIN lent USING (person_id)
WHERE person_id IS NOT NULL
"""
