"""Small raw sheets built by the tests. All names and values are made up."""

from __future__ import annotations

CUSTOMER_DDL = ("customer_id bigint, surname string, credit_score int, geography string, "
                "gender string, age int, tenure int, estimated_salary string, "
                "source_file string")
ACCOUNT_DDL = ("customer_id bigint, balance string, num_of_products int, has_cr_card string, "
               "tenure int, is_active_member string, exited int, source_file string")

CUSTOMERS = [
    (101, " Abbott\t", 580, "FRA", " male", 30, 2, "€94,619.74", "a.xlsx"),
    (101, " Abbott\t", 580, "FRA", " male", 30, 2, "€94,619.74", "b.xlsx"),  # exact copy
    (102, "Zoë-Ann", 581, "Germany ", "FEMALE ", 41, 5, "-999999", "a.xlsx"),
    (103, None, 850, " French ", "mALE", None, 0, "nan", "a.xlsx"),
    (104, "O'Neil", 300, "Spain", "Female", 61, 10, "$ 1,000", "b.xlsx"),
]
ACCOUNTS = [
    (101, "0", 1, "Yes", 2, "yes", 1, "a.xlsx"),
    (102, "€50,000.01", 3, " No", 5, " no", 0, "a.xlsx"),
    (102, "€50,000.01", 3, " No", 5, " no", 0, "b.xlsx"),  # exact copy
    (103, "nan", 4, "YES", 0, "Yes", 1, "a.xlsx"),
    (104, "150000", 2, "no\t", 10, "NO", 0, "b.xlsx"),
]


def sheets(spark, customers=CUSTOMERS, accounts=ACCOUNTS):
    return (spark.createDataFrame(customers, CUSTOMER_DDL),
            spark.createDataFrame(accounts, ACCOUNT_DDL))
