"""The cleaning and reporting rules restated as plain SQL, for cross-checking.

These statements compute the same results as the Spark jobs, written for an
embedded SQL engine (DuckDB dialect) over the raw tables registered as views
under their table names. The test suite runs them on small tables and compares
the rows with the DataFrame results; they are a second, independent statement
of the rules, not part of any job.
"""

from __future__ import annotations

from churnkit import config as cfg

# Unicode white space as a regular-expression character class (RE2 syntax).
_WS = r"[\p{Z}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in cfg.MISSING_TOKENS)
_PLAIN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(c: str) -> str:
    bare = f"regexp_replace({c}, '[€$£,{_WS[1:-1]}]', '', 'g')"
    return f"(CASE WHEN regexp_matches({bare}, '{_PLAIN}') THEN TRY_CAST({bare} AS DOUBLE) END)"


def _yes_no(c: str) -> str:
    return f"(CASE lower({_strip(c)}) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)"


def _title(c: str) -> str:
    runs = f"regexp_extract_all({_strip(c)}, '\\p{{L}}+|\\P{{L}}+')"
    return (f"(CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform({runs}, "
            f"lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
            f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END)")


def _band(c: str, edges, labels) -> str:
    parts = []
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = f"{c} >= {lo}" if i == 0 else f"{c} > {lo}"
        if hi != float("inf"):
            cond += f" AND {c} <= {hi}"
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"(CASE {' '.join(parts)} END)"


def _round(x: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


DEDUPLICATED_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, {_tok('surname')}, credit_score, {_tok('geography')},
       {_tok('gender')}, age, tenure, {_tok('estimated_salary')}
FROM customer_info
"""

DEDUPLICATED_ACCOUNTS_SQL = f"""
SELECT DISTINCT customer_id, {_tok('balance')}, num_of_products, {_tok('has_cr_card')},
       tenure, {_tok('is_active_member')}, exited
FROM account_info
"""

CUSTOMERS_TOKENS_NULLED_SQL = f"""
SELECT customer_id, {_tok('surname')}, credit_score, {_tok('geography')}, {_tok('gender')},
       age, tenure, {_tok('estimated_salary')}, source_file
FROM customer_info
"""

PARSED_SALARIES_SQL = f"""
SELECT raw_salary, CASE WHEN v >= 0 THEN v END AS EstimatedSalary
FROM (SELECT raw_salary, {_amount('raw_salary')} AS v
      FROM (SELECT DISTINCT {_tok('estimated_salary')} FROM customer_info) t(raw_salary))
"""

PARSED_BALANCES_SQL = f"""
SELECT raw_balance, {_amount('raw_balance')} AS Balance
FROM (SELECT DISTINCT {_tok('balance')} FROM account_info) t(raw_balance)
"""

CANONICAL_COUNTRIES_SQL = f"""
SELECT raw_geography,
       CASE WHEN s = 'FRA' OR s = 'French' THEN 'France' ELSE s END AS Geography
FROM (SELECT raw_geography, {_strip('raw_geography')} AS s
      FROM (SELECT DISTINCT {_tok('geography')} FROM customer_info) t(raw_geography))
"""

STRIPPED_SURNAMES_SQL = f"""
SELECT raw_surname, {_strip('raw_surname')} AS Surname
FROM (SELECT DISTINCT {_tok('surname')} FROM customer_info) t(raw_surname)
"""

TITLE_CASED_GENDERS_SQL = f"""
SELECT raw_gender, {_title('raw_gender')} AS Gender
FROM (SELECT DISTINCT {_tok('gender')} FROM customer_info) t(raw_gender)
"""

ACTIVITY_FLAGS_SQL = f"""
SELECT raw_value, {_yes_no('raw_value')} AS IsActiveMember
FROM (SELECT DISTINCT {_tok('is_active_member')} FROM account_info) t(raw_value)
"""

CREDIT_CATEGORIES_SQL = f"""
SELECT CreditScore, {_band('CreditScore', cfg.CREDIT_EDGES, cfg.CREDIT_LABELS)}
       AS CreditCategory
FROM (SELECT DISTINCT credit_score AS CreditScore FROM customer_info)
"""

PRODUCT_GROUPS_SQL = """
SELECT NumOfProducts,
       CASE WHEN NumOfProducts >= 3 THEN 'Three+'
            WHEN NumOfProducts IS NOT NULL THEN CAST(NumOfProducts AS VARCHAR) END
       AS ProductGroup
FROM (SELECT DISTINCT num_of_products AS NumOfProducts FROM account_info)
"""

REPEATED_KEYS_SQL = f"""
SELECT 'Customer_Info' AS sheet, customer_id, count(*) AS rows
FROM ({DEDUPLICATED_CUSTOMERS_SQL}) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'Account_Info', customer_id, count(*)
FROM ({DEDUPLICATED_ACCOUNTS_SQL}) GROUP BY customer_id HAVING count(*) > 1
"""

UNMATCHED_KEYS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id FROM ({DEDUPLICATED_CUSTOMERS_SQL})),
     a AS (SELECT DISTINCT customer_id FROM ({DEDUPLICATED_ACCOUNTS_SQL}))
SELECT customer_id, 'Account_Info' AS missing_from FROM c
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM a
                                                 WHERE customer_id IS NOT NULL)
UNION ALL
SELECT customer_id, 'Customer_Info' FROM a
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c
                                                 WHERE customer_id IS NOT NULL)
"""

UNEXPECTED_OUTCOMES_SQL = f"""
SELECT CAST(exited AS INTEGER) AS value, count(*) AS rows
FROM ({DEDUPLICATED_ACCOUNTS_SQL})
WHERE exited IS NOT NULL AND exited NOT IN (0, 1)
GROUP BY exited
"""

RAW_JOIN_SQL = f"""
SELECT c.customer_id, c.surname, c.credit_score, c.geography, c.gender, c.age, c.tenure,
       c.estimated_salary, a.balance, a.num_of_products, a.has_cr_card,
       a.is_active_member, a.exited
FROM ({DEDUPLICATED_CUSTOMERS_SQL}) c JOIN ({DEDUPLICATED_ACCOUNTS_SQL}) a
  ON c.customer_id = a.customer_id
"""

CARD_COPY_DECISION_SQL = f"""
SELECT count(*) FILTER (WHERE {_yes_no('has_cr_card')} IS DISTINCT FROM
                              {_yes_no('is_active_member')}) = 0 AS is_copy,
       count(*) FILTER (WHERE {_yes_no('has_cr_card')} IS DISTINCT FROM
                              {_yes_no('is_active_member')}) AS differing_rows
FROM ({DEDUPLICATED_ACCOUNTS_SQL})
"""

CLEANED_CUSTOMERS_SQL = f"""
WITH c AS ({DEDUPLICATED_CUSTOMERS_SQL}),
     a AS ({DEDUPLICATED_ACCOUNTS_SQL}),
     flag AS ({CARD_COPY_DECISION_SQL}),
     j AS (
  SELECT CAST(c.customer_id AS BIGINT) AS CustomerId,
         {_strip('c.surname')} AS Surname,
         CAST(c.credit_score AS INTEGER) AS CreditScore,
         CASE WHEN {_strip('c.geography')} IN ('FRA', 'French') THEN 'France'
              ELSE {_strip('c.geography')} END AS Geography,
         {_title('c.gender')} AS Gender,
         CAST(c.age AS INTEGER) AS Age,
         CAST(c.tenure AS INTEGER) AS Tenure,
         {_amount('a.balance')} AS Balance,
         CAST(a.num_of_products AS INTEGER) AS NumOfProducts,
         CASE WHEN (SELECT is_copy FROM flag) THEN NULL
              ELSE CAST({_yes_no('a.has_cr_card')} AS INTEGER) END AS HasCrCard,
         CAST({_yes_no('a.is_active_member')} AS INTEGER) AS IsActiveMember,
         CASE WHEN {_amount('c.estimated_salary')} >= 0
              THEN {_amount('c.estimated_salary')} END AS EstimatedSalary,
         CAST(a.exited AS INTEGER) AS Exited
  FROM c JOIN a ON c.customer_id = a.customer_id)
SELECT *,
       {_band('Age', cfg.AGE_EDGES, cfg.AGE_LABELS)} AS AgeGroup,
       {_band('Balance', cfg.BALANCE_EDGES, cfg.BALANCE_LABELS)} AS BalanceGroup,
       {_band('CreditScore', cfg.CREDIT_EDGES, cfg.CREDIT_LABELS)} AS CreditCategory,
       CASE IsActiveMember WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END
         AS ActivityStatus,
       CASE WHEN NumOfProducts >= 3 THEN 'Three+'
            WHEN NumOfProducts IS NOT NULL THEN CAST(NumOfProducts AS VARCHAR) END
         AS ProductGroup
FROM j
"""


def _segments_sql(dims) -> str:
    parts = []
    for i, d in enumerate(dims):
        parts.append(f"""
  SELECT '{d}' AS segment, CAST({d} AS VARCHAR) AS segment_value, {i + 1} AS dim_pos,
         count(*) AS customer_count, coalesce(sum(Exited), 0) AS churned_count,
         avg(Exited) AS raw_rate
  FROM cleaned WHERE {d} IS NOT NULL GROUP BY {d}""")
    return f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     overall AS (SELECT avg(Exited) AS r FROM cleaned),
     g AS ({' UNION ALL '.join(parts)})
SELECT segment, segment_value, CAST(customer_count AS BIGINT) AS customer_count,
       CAST(churned_count AS BIGINT) AS churned_count,
       {_round('raw_rate', 4)} AS churn_rate,
       {_round(f"({_round('raw_rate', 4)} - (SELECT r FROM overall)) * 100", 2)}
         AS pp_difference_from_overall,
       CAST(row_number() OVER (ORDER BY dim_pos, segment_value) AS INTEGER) AS sort_pos
FROM g
"""


SEGMENT_REPORT_SQL = _segments_sql(cfg.REPORT_DIMENSIONS)
CREDIT_AND_GEOGRAPHY_SEGMENTS_SQL = _segments_sql(("CreditCategory", "Geography"))

CHURN_KPIS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(coalesce(sum(Exited), 0) AS BIGINT) AS churned_customers,
       {_round('avg(Exited)', 4)} AS overall_churn_rate,
       CAST(count(Age) AS BIGINT) AS age_available_customers,
       false AS has_credit_card_included
FROM cleaned
"""

OVERALL_RATE_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT avg(Exited) AS overall_rate, CAST(count(Exited) AS BIGINT) AS outcome_rows,
       CAST(coalesce(sum(Exited), 0) AS BIGINT) AS churned
FROM cleaned
"""

DERIVED_FIELD_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
{' UNION ALL '.join(
    f"SELECT '{f}' AS field, {f} AS label, CAST(count(*) AS BIGINT) AS customers "
    f"FROM cleaned GROUP BY {f}"
    for f in ("AgeGroup", "BalanceGroup", "CreditCategory", "ActivityStatus", "ProductGroup"))}
"""


def _view_sql(view: str, order, where: str = "") -> str:
    if order == "rate":
        key = "churn_rate DESC NULLS LAST, member NULLS LAST"
    elif order == "member":
        key = "member NULLS LAST"
    else:
        listed = " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(order))
        key = f"CASE member {listed} END NULLS LAST, member NULLS LAST"
    return f"""
  SELECT '{view}' AS view, member, customers, churn_rate,
         CASE WHEN churn_rate IS NOT NULL
              THEN printf('%.1f%%', {_round('churn_rate * 100', 1)}) END AS rate_label,
         CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS sort_pos
  FROM (SELECT {view} AS member, CAST(count(*) AS BIGINT) AS customers,
               avg(Exited) AS churn_rate
        FROM cleaned {where} GROUP BY {view})"""


def _dashboard_sql(where: str = "") -> str:
    views = " UNION ALL ".join(_view_sql(v, o, where) for v, o in cfg.DASHBOARD_VIEWS)
    return f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})\n{views}"


DASHBOARD_VIEWS_SQL = _dashboard_sql()
FEMALE_DASHBOARD_VIEWS_SQL = _dashboard_sql("WHERE Gender = 'Female'")


def single_view_sql(view: str) -> str:
    """One dashboard view, all genders, without the view column."""
    order = dict(cfg.DASHBOARD_VIEWS)[view]
    inner = _view_sql(view, order)
    return (f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})\n"
            f"SELECT member, customers, churn_rate, rate_label, sort_pos FROM ({inner})")


KEY_COVERAGE_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     r AS (SELECT DISTINCT customer_id FROM reference_customers
           WHERE customer_id IS NOT NULL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM reference_customers) AS reference_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM r) AS reference_unique_customer_ids,
       (SELECT CAST(count(*) AS BIGINT) FROM r
        WHERE customer_id IN (SELECT CustomerId FROM cleaned)) AS shared_customer_ids
"""

COVERAGE_GAPS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     r AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS n FROM reference_customers
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CustomerId AS customer_id, 'cleaned' AS only_in, CAST(0 AS BIGINT) AS reference_rows
FROM cleaned WHERE CustomerId NOT IN (SELECT customer_id FROM r)
UNION ALL
SELECT customer_id, 'reference', n FROM r
WHERE customer_id NOT IN (SELECT CustomerId FROM cleaned WHERE CustomerId IS NOT NULL)
"""

DISTINCT_KEY_COUNTS_SQL = f"""
SELECT 'Customer_Info' AS input, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys
FROM ({DEDUPLICATED_CUSTOMERS_SQL})
UNION ALL
SELECT 'Account_Info', count(*), count(DISTINCT customer_id)
FROM ({DEDUPLICATED_ACCOUNTS_SQL})
UNION ALL
SELECT 'cleaned', count(*), count(DISTINCT CustomerId) FROM ({CLEANED_CUSTOMERS_SQL})
"""

ROW_ACCOUNTING_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT 'Customer_Info' AS sheet, CAST((SELECT count(*) FROM customer_info) AS BIGINT)
         AS raw_rows,
       CAST((SELECT count(*) FROM ({DEDUPLICATED_CUSTOMERS_SQL})) AS BIGINT)
         AS deduplicated_rows,
       CAST((SELECT count(*) FROM customer_info)
            - (SELECT count(*) FROM ({DEDUPLICATED_CUSTOMERS_SQL})) AS BIGINT)
         AS duplicates_removed,
       CAST((SELECT count(*) FROM cleaned) AS BIGINT) AS processed_rows
UNION ALL
SELECT 'Account_Info', (SELECT count(*) FROM account_info),
       (SELECT count(*) FROM ({DEDUPLICATED_ACCOUNTS_SQL})),
       (SELECT count(*) FROM account_info)
         - (SELECT count(*) FROM ({DEDUPLICATED_ACCOUNTS_SQL})),
       (SELECT count(*) FROM cleaned)
"""

SEGMENT_NULL_EXCLUSIONS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
{' UNION ALL '.join(
    f"SELECT '{d}' AS segment, CAST(count({d}) AS BIGINT) AS included, "
    f"CAST(count(*) - count({d}) AS BIGINT) AS excluded, "
    f"CAST(count(DISTINCT {d}) AS BIGINT) AS values FROM cleaned"
    for d in cfg.REPORT_DIMENSIONS)}
"""

EXCLUSION_NOTES_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT 'HasCrCard' AS field, 'Unreliable source field.' AS note
UNION ALL
SELECT 'AgeGroup', CAST(count(*) - count(Age) AS VARCHAR) || ' records lack age.'
FROM cleaned
UNION ALL
SELECT 'EstimatedSalary', CAST(count(*) - count(EstimatedSalary) AS VARCHAR)
       || ' invalid sentinel values were converted to missing.'
FROM cleaned
"""

GENDER_FILTER_MEMBERS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT Gender AS member, CAST(count(*) AS BIGINT) AS customers,
       CAST(row_number() OVER (ORDER BY Gender) AS INTEGER) AS sort_pos
FROM cleaned WHERE Gender IS NOT NULL GROUP BY Gender
"""

AGE_GROUPS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT Age, {_band('Age', cfg.AGE_EDGES, cfg.AGE_LABELS)} AS AgeGroup
FROM (SELECT DISTINCT Age FROM cleaned)
"""

BALANCE_GROUPS_SQL = f"""
SELECT Balance, {_band('Balance', cfg.BALANCE_EDGES, cfg.BALANCE_LABELS)} AS BalanceGroup
FROM (SELECT DISTINCT {_amount('balance')} AS Balance FROM ({DEDUPLICATED_ACCOUNTS_SQL}))
"""

ACTIVITY_LABELS_SQL = f"""
SELECT IsActiveMember,
       CASE IsActiveMember WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END AS ActivityStatus
FROM (SELECT DISTINCT CAST({_yes_no('is_active_member')} AS INTEGER) AS IsActiveMember
      FROM ({DEDUPLICATED_ACCOUNTS_SQL}))
"""

NULL_PROFILE_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
SELECT * FROM ({' UNION ALL '.join(
    f"SELECT '{c}' AS column, {i + 1} AS position, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM cleaned"
    for i, c in enumerate(cfg.CLEANED_COLUMNS))}) WHERE nulls > 0
"""

ACCOUNTS_TOKENS_NULLED_SQL = f"""
SELECT customer_id, {_tok('balance')}, num_of_products, {_tok('has_cr_card')}, tenure,
       {_tok('is_active_member')}, exited, source_file
FROM account_info
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT 'Customer_Info' AS sheet, customer_id, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(DISTINCT source_file)) AS source_files
FROM ({CUSTOMERS_TOKENS_NULLED_SQL})
GROUP BY customer_id, surname, credit_score, geography, gender, age, tenure, estimated_salary
HAVING count(*) > 1
UNION ALL
SELECT 'Account_Info', customer_id, CAST(count(*) AS BIGINT),
       list_sort(list(DISTINCT source_file))
FROM ({ACCOUNTS_TOKENS_NULLED_SQL})
GROUP BY customer_id, balance, num_of_products, has_cr_card, tenure, is_active_member, exited
HAVING count(*) > 1
"""

CLEANED_CUSTOMER_SHEET_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS CustomerId, {_strip('surname')} AS Surname,
       CAST(credit_score AS INTEGER) AS CreditScore,
       CASE WHEN {_strip('geography')} IN ('FRA', 'French') THEN 'France'
            ELSE {_strip('geography')} END AS Geography,
       {_title('gender')} AS Gender, CAST(age AS INTEGER) AS Age,
       CAST(tenure AS INTEGER) AS Tenure,
       CASE WHEN {_amount('estimated_salary')} >= 0 THEN {_amount('estimated_salary')} END
         AS EstimatedSalary
FROM ({DEDUPLICATED_CUSTOMERS_SQL})
"""

CLEANED_ACCOUNT_SHEET_SQL = f"""
WITH flag AS ({CARD_COPY_DECISION_SQL})
SELECT CAST(customer_id AS BIGINT) AS CustomerId, {_amount('balance')} AS Balance,
       CAST(num_of_products AS INTEGER) AS NumOfProducts,
       CASE WHEN (SELECT is_copy FROM flag) THEN NULL
            ELSE CAST({_yes_no('has_cr_card')} AS INTEGER) END AS HasCrCard,
       CAST(tenure AS INTEGER) AS Tenure,
       CAST({_yes_no('is_active_member')} AS INTEGER) AS IsActiveMember,
       CAST(exited AS INTEGER) AS Exited
FROM ({DEDUPLICATED_ACCOUNTS_SQL})
"""

QUARANTINED_CARDS_SQL = f"SELECT CustomerId, HasCrCard FROM ({CLEANED_ACCOUNT_SHEET_SQL})"

# Distinct disagreeing (customer, account) tenure pairs per matched key; with
# unique keys, one row per disagreeing customer.
TENURE_DISAGREEMENTS_SQL = f"""
SELECT CAST(c.customer_id AS BIGINT) AS customer_id,
       CAST(c.tenure AS INTEGER) AS tenure_customer, CAST(a.tenure AS INTEGER) AS tenure_account,
       CAST(count(*) AS BIGINT) AS pairs
FROM ({DEDUPLICATED_CUSTOMERS_SQL}) c JOIN ({DEDUPLICATED_ACCOUNTS_SQL}) a
  ON c.customer_id = a.customer_id
WHERE NOT coalesce(c.tenure = a.tenure, false)
GROUP BY 1, 2, 3
"""


def _one_dimension_sql(dim: str) -> str:
    return (f"SELECT segment, segment_value, customer_count, churned_count, churn_rate, "
            f"pp_difference_from_overall FROM ({_segments_sql((dim,))})")


GEOGRAPHY_SUMMARY_SQL = _one_dimension_sql("Geography")
BALANCE_GROUP_SUMMARY_SQL = _one_dimension_sql("BalanceGroup")

_EXPECTED_COUNTRIES = "[" + ", ".join(f"'{g}'" for g in cfg.EXPECTED_GEOGRAPHY) + "]"

GEOGRAPHY_DOMAIN_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     v AS (SELECT coalesce(list(DISTINCT Geography ORDER BY Geography), []) AS vals
           FROM cleaned WHERE Geography IS NOT NULL)
SELECT vals AS geography_values, CAST(len(vals) AS INTEGER) AS values_count,
       list_sort(vals) = list_sort({_EXPECTED_COUNTRIES}) AS expected_match
FROM v
"""

GEOGRAPHY_DOMAIN_DIFFERENCE_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     v AS (SELECT DISTINCT Geography AS value FROM cleaned WHERE Geography IS NOT NULL),
     e AS (SELECT unnest({_EXPECTED_COUNTRIES}) AS value)
SELECT value, 'unexpected' AS kind FROM v WHERE value NOT IN (SELECT value FROM e)
UNION ALL
SELECT value, 'missing' FROM e WHERE value NOT IN (SELECT value FROM v)
"""

_PADDED_TEXT = ("Surname", "Geography", "Gender", "AgeGroup", "BalanceGroup",
                "CreditCategory", "ActivityStatus", "ProductGroup")

PADDED_LABELS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL})
{' UNION ALL '.join(
    f"SELECT '{c}' AS column, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM cleaned "
    f"WHERE regexp_matches({c}, '^{_WS}|{_WS}$') GROUP BY {c}"
    for c in _PADDED_TEXT)}
"""

DASHBOARD_PERCENT_LABELS_SQL = f"""
SELECT DISTINCT churn_rate, rate_label FROM ({DASHBOARD_VIEWS_SQL})
WHERE churn_rate IS NOT NULL
"""


def grain_sql(expected_rows: int = 10000) -> str:
    """Row count, distinct keys and repeated keys of the cleaned table against a size."""
    return f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     s AS (SELECT CAST(count(*) AS BIGINT) AS rows,
                  CAST(count(DISTINCT CustomerId) AS BIGINT) AS distinct_keys,
                  CAST((SELECT count(*) FROM (SELECT CustomerId FROM cleaned
                        WHERE CustomerId IS NOT NULL
                        GROUP BY CustomerId HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
           FROM cleaned)
SELECT rows, distinct_keys, repeated_keys,
       rows = {expected_rows} AND distinct_keys = {expected_rows} AND repeated_keys = 0
         AS passed
FROM s
"""


def _rate_text(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NOT NULL THEN printf('%.4f', {_round(x, 4)}) END)"


def null_counts_sql(surname_nulls: int = 3, age_nulls: int = 3, salary_nulls: int = 3) -> str:
    """Intended null counts of the cleaned table against expected figures."""
    rows = [("surname_nulls", "count(*) - count(Surname)", surname_nulls),
            ("age_nulls", "count(*) - count(Age)", age_nulls),
            ("salary_nulls", "count(*) - count(EstimatedSalary)", salary_nulls),
            ("card_all_null", "count(HasCrCard)", 0)]
    body = " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", CAST({expr} AS VARCHAR) AS observed, "
        f"'{want}' AS expected FROM cleaned" for name, expr, want in rows)
    return (f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}), checks AS ({body})\n"
            f"SELECT \"check\", observed, expected, observed = expected AS passed FROM checks")


def metrics_sql(churned: int = 2037, overall: str = "0.2037",
                groups=(("Geography", "Germany", "0.3244"),
                        ("ActivityStatus", "Inactive", "0.2685"),
                        ("ActivityStatus", "Active", "0.1427"))) -> str:
    """Churn total, overall rate and named group rates against expected text."""
    rows = [("churned", "CAST(coalesce(sum(Exited), 0) AS VARCHAR)", str(churned)),
            ("overall_rate", _rate_text("avg(Exited)"), overall)]
    rows += [(f"{d}={v}", _rate_text(f"avg(CASE WHEN {d} = '{v}' THEN Exited END)"), r)
             for d, v, r in groups]
    body = " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", {expr} AS observed, '{want}' AS expected FROM cleaned"
        for name, expr, want in rows)
    return (f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}), checks AS ({body})\n"
            f"SELECT \"check\", observed, expected, coalesce(observed = expected, false) AS passed "
            f"FROM checks")


def _value_set_text(c: str) -> str:
    listed = f"array_to_string(list_sort(list(DISTINCT CAST({c} AS VARCHAR))), ',')"
    return (f"(CASE WHEN count(*) > count({c}) THEN "
            f"concat_ws(',', nullif({listed}, ''), 'null') ELSE {listed} END)")


CATEGORY_SETS_SQL = f"""
WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}),
     checks AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS \"check\", {_value_set_text(c)} AS observed, '{e}' AS expected FROM cleaned"
    for c, e in (("Geography", "France,Germany,Spain"), ("Gender", "Female,Male"),
                 ("Exited", "0,1"), ("IsActiveMember", "0,1"),
                 ("ProductGroup", "1,2,Three+")))})
SELECT "check", observed, expected, observed = expected AS passed FROM checks
"""

CLEANING_GATES_SQL = f"""
WITH c AS ({DEDUPLICATED_CUSTOMERS_SQL}),
     a AS ({DEDUPLICATED_ACCOUNTS_SQL}),
     cc AS ({CLEANED_CUSTOMER_SHEET_SQL}),
     geo AS (SELECT DISTINCT Geography AS value FROM cc
             WHERE Geography IS NOT NULL
               AND CustomerId IN (SELECT customer_id FROM a WHERE customer_id IS NOT NULL)),
     e AS (SELECT unnest({_EXPECTED_COUNTRIES}) AS value),
     g AS (
  SELECT 1 AS gate, 'customer_unique_key' AS name,
         (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id
                                HAVING count(*) > 1)) AS violations
  UNION ALL
  SELECT 2, 'account_unique_key',
         (SELECT count(*) FROM (SELECT customer_id FROM a GROUP BY customer_id
                                HAVING count(*) > 1))
  UNION ALL
  SELECT 3, 'key_sets_equal', (SELECT count(*) FROM ({UNMATCHED_KEYS_SQL}))
  UNION ALL
  SELECT 4, 'tenure_agrees', (SELECT count(*) FROM c JOIN a ON c.customer_id = a.customer_id
          WHERE c.tenure IS NULL OR a.tenure IS NULL OR c.tenure <> a.tenure)
  UNION ALL
  SELECT 5, 'geography_domain',
         (SELECT count(*) FROM geo WHERE value NOT IN (SELECT value FROM e))
         + (SELECT count(*) FROM e WHERE value NOT IN (SELECT value FROM geo))
  UNION ALL
  SELECT 6, 'exited_binary',
         (SELECT count(*) FROM c JOIN a ON c.customer_id = a.customer_id
          WHERE a.exited IS NOT NULL AND a.exited NOT IN (0, 1)))
SELECT CAST(gate AS INTEGER) AS gate, name, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM g
"""


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 'true' ELSE 'false' END)"


def _quality_observed() -> list[tuple[str, str]]:
    """(check, observed expression over ``cleaned``) for the nineteen assertions."""
    def rate(dim: str, value: str) -> str:
        return _rate_text(f"avg(CASE WHEN {dim} = '{value}' THEN Exited END)")

    repeated = ("(SELECT count(*) FROM (SELECT CustomerId FROM cleaned "
                "GROUP BY CustomerId HAVING count(*) > 1))")
    return [
        ("rows", "CAST(count(*) AS VARCHAR)"),
        ("distinct_keys", "CAST(count(DISTINCT CustomerId) AS VARCHAR)"),
        ("no_repeated_keys", _flag(f"{repeated} = 0")),
        ("geography_set", _value_set_text("Geography")),
        ("gender_set", _value_set_text("Gender")),
        ("exited_set", _value_set_text("Exited")),
        ("active_set", _value_set_text("IsActiveMember")),
        ("surname_nulls", "CAST(count(*) - count(Surname) AS VARCHAR)"),
        ("age_nulls", "CAST(count(*) - count(Age) AS VARCHAR)"),
        ("salary_nulls", "CAST(count(*) - count(EstimatedSalary) AS VARCHAR)"),
        ("card_all_null", _flag("count(HasCrCard) = 0")),
        ("churned", "CAST(coalesce(sum(Exited), 0) AS VARCHAR)"),
        ("overall_rate", _rate_text("avg(Exited)")),
        ("germany_rate", rate("Geography", "Germany")),
        ("inactive_rate", rate("ActivityStatus", "Inactive")),
        ("active_rate", rate("ActivityStatus", "Active")),
        ("age_group_filled", "CAST(count(AgeGroup) AS VARCHAR)"),
        ("product_group_set", _value_set_text("ProductGroup")),
        ("product_group_unpadded",
         _flag(f"count(*) FILTER (WHERE regexp_matches(ProductGroup, '^{_WS}|{_WS}$')) = 0")),
    ]


def quality_sql(rows: int = 10000, surname_nulls: int = 3, age_nulls: int = 3,
                salary_nulls: int = 3, churned: int = 2037, overall: str = "0.2037",
                germany: str = "0.3244", inactive: str = "0.2685", active: str = "0.1427",
                age_group_filled: int = 9997) -> str:
    """The nineteen quality assertions over the cleaned table, one row each."""
    wanted = (str(rows), str(rows), "true", "France,Germany,Spain", "Female,Male", "0,1",
              "0,1", str(surname_nulls), str(age_nulls), str(salary_nulls), "true",
              str(churned), overall, germany, inactive, active, str(age_group_filled),
              "1,2,Three+", "true")
    checks = [(name, expr, want) for (name, expr), want in zip(_quality_observed(), wanted)]
    body = " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", {expr} AS observed, '{want}' AS expected, "
        f"{i} AS pos FROM {'(SELECT 1)' if name == 'no_repeated_keys' else 'cleaned'}"
        for i, (name, expr, want) in enumerate(checks))
    return (f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}), checks AS ({body})\n"
            f"SELECT \"check\", observed, coalesce(observed = expected, false) AS passed "
            f"FROM checks ORDER BY pos")


def quality_derived_sql() -> str:
    """The nineteen assertions, expected values taken from the deduplicated sheets."""
    def has_null(expr: str) -> str:
        return f"CASE WHEN count(*) > count({expr}) THEN 'null' END"

    active = _yes_no("is_active_member")
    groups = ("(CASE WHEN num_of_products >= 3 THEN 'Three+' WHEN num_of_products "
              "IS NOT NULL THEN CAST(num_of_products AS VARCHAR) END)")
    salary = _amount("estimated_salary")
    expected = [
        ("rows", "CAST(count(DISTINCT customer_id) AS VARCHAR)", "c"),
        ("distinct_keys", "CAST(count(DISTINCT customer_id) AS VARCHAR)", "c"),
        ("no_repeated_keys", "'true'", "(SELECT 1)"),
        ("geography_set", f"concat_ws(',', 'France,Germany,Spain', {has_null('geography')})",
         "c"),
        ("gender_set", f"concat_ws(',', 'Female,Male', {has_null('gender')})", "c"),
        ("exited_set", f"concat_ws(',', '0,1', {has_null('exited')})", "a"),
        ("active_set", f"concat_ws(',', '0,1', {has_null(active)})", "a"),
        ("surname_nulls", "CAST(count(*) - count(surname) AS VARCHAR)", "c"),
        ("age_nulls", "CAST(count(*) - count(age) AS VARCHAR)", "c"),
        ("salary_nulls",
         f"CAST(count(*) FILTER (WHERE NOT coalesce({salary} >= 0, false)) AS VARCHAR)", "c"),
        ("card_all_null", _flag("is_copy"), f"({CARD_COPY_DECISION_SQL})"),
        ("churned", "CAST(coalesce(sum(exited), 0) AS VARCHAR)", "a"),
        ("overall_rate", _rate_text("avg(exited)"), "a"),
        ("germany_rate", _rate_text("avg(a.exited)"),
         f"c JOIN a ON c.customer_id = a.customer_id WHERE {_strip('c.geography')} = 'Germany'"),
        ("inactive_rate", _rate_text(f"avg(CASE WHEN {active} = 0 THEN exited END)"), "a"),
        ("active_rate", _rate_text(f"avg(CASE WHEN {active} = 1 THEN exited END)"), "a"),
        ("age_group_filled",
         f"CAST(count(*) FILTER (WHERE age >= {cfg.AGE_EDGES[0]}) AS VARCHAR)", "c"),
        ("product_group_set", _value_set_text(groups), "a"),
        ("product_group_unpadded", "'true'", "(SELECT 1)"),
    ]
    observed = " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", {expr} AS observed "
        f"FROM {'(SELECT 1)' if name == 'no_repeated_keys' else 'cleaned'}"
        for name, expr in _quality_observed())
    wanted = " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", {expr} AS expected, {i} AS pos FROM {src}"
        for i, (name, expr, src) in enumerate(expected))
    return (f"WITH cleaned AS ({CLEANED_CUSTOMERS_SQL}), c AS ({DEDUPLICATED_CUSTOMERS_SQL}), "
            f"a AS ({DEDUPLICATED_ACCOUNTS_SQL}), obs AS ({observed}), exp AS ({wanted})\n"
            f"SELECT e.\"check\", o.observed, e.expected, "
            f"coalesce(o.observed = e.expected, false) AS passed "
            f"FROM exp e LEFT JOIN obs o ON o.\"check\" = e.\"check\" ORDER BY e.pos")


def _csv_field(x: str) -> str:
    text = f"CAST({x} AS VARCHAR)"
    return (f"coalesce(CASE WHEN regexp_matches({text}, '[,\"\\n\\r]') "
            f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END, '')")


_SUMMARY_COLUMNS = ("segment", "segment_value", "customer_count", "churned_count",
                    "churn_rate", "pp_difference_from_overall")

SUMMARY_CSV_LINES_SQL = f"""
WITH r AS ({SEGMENT_REPORT_SQL})
SELECT 1 AS line_no, '{",".join(_SUMMARY_COLUMNS)}' AS line
UNION ALL
SELECT CAST(sort_pos + 1 AS INTEGER),
       {" || ',' || ".join(_csv_field(c) for c in _SUMMARY_COLUMNS)}
FROM r
"""

KPI_DOCUMENT_SQL = f"""
WITH k AS ({CHURN_KPIS_SQL})
SELECT '{{' || chr(10)
       || '  "customers": ' || customers || ',' || chr(10)
       || '  "churned_customers": ' || churned_customers || ',' || chr(10)
       || '  "overall_churn_rate": ' || coalesce(CAST(overall_churn_rate AS VARCHAR), 'null')
       || ',' || chr(10)
       || '  "age_available_customers": ' || age_available_customers || ',' || chr(10)
       || '  "has_credit_card_included": '
       || CASE WHEN has_credit_card_included THEN 'true' ELSE 'false' END || chr(10)
       || '}}' AS document
FROM k
"""

WORKBOOK_WRITE_DELAY_SQL = r"""
WITH f AS (
  SELECT path, modified_at,
         regexp_extract(path, '(\d{4}-\d{2}-\d{2})\.xlsx$', 1) AS d FROM workbook_files)
SELECT path AS source_file,
       CASE WHEN d <> '' THEN CAST(d AS DATE) END AS export_date,
       modified_at AT TIME ZONE 'UTC' AS modified_at,
       CASE WHEN d <> '' THEN CAST(floor((epoch(modified_at) - epoch(CAST(d AS TIMESTAMP)))
                                         / 86400) AS INTEGER) END AS days_after_export,
       CASE WHEN d <> '' THEN floor((epoch(modified_at) - epoch(CAST(d AS TIMESTAMP)))
                                    / 86400) >= 1 END AS late
FROM f
"""
