"""churnkit: customer data cleaning and churn reporting as Spark DataFrame operators.

The library turns raw customer and account sheets into one validated row per
customer (token nulling, exact deduplication, text and currency normalisation,
key and tenure reconciliation, a one-to-one join and derived bands), then
produces the cleaning audit, quality checks, KPIs, churn rates by segment and
dashboard-ready views. Every step is a lazy DataFrame transformation that runs
on Spark; only job runners trigger actions.
"""

__version__ = "0.1.0"
