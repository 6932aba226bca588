"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit import config as cfg
from churnkit.functions import (
    activity_label,
    canonical_labels,
    null_tokens,
    parse_amount,
    percent_label,
    product_group,
    right_closed_band,
    round_half_even,
    strip_whitespace,
    title_case_letters,
    yes_no_flag,
)
from churnkit.operators.cleaning import salary_value


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def mapped(spark, values, fn, ddl="v string"):
    rows = one_column(spark, values, ddl).select("v", fn(F.col("v")).alias("out")).collect()
    return {r.v: r.out for r in rows}


def test_parse_amount_strips_symbols_and_spaces(spark):
    out = mapped(spark, ["€94,619.74", "120,789.93 €", "$ 164605.74", "£0", "\t1 000 ",
                         "-999999", "-€999,999", "1.2e5", "83.807,86", "(5)", "¥500",
                         "", "nan", "None", None], parse_amount)
    assert out["€94,619.74"] == pytest.approx(94619.74)
    assert out["120,789.93 €"] == pytest.approx(120789.93)
    assert out["$ 164605.74"] == pytest.approx(164605.74)
    assert out["£0"] == 0.0
    assert out["\t1 000 "] == 1000.0
    assert out["-999999"] == -999999.0
    assert out["-€999,999"] == -999999.0
    assert out["1.2e5"] == 120000.0
    # European notation loses its comma and is read as 83.80786.
    assert out["83.807,86"] == pytest.approx(83.80786)
    for junk in ("(5)", "¥500", "", "nan", "None", None):
        assert out[junk] is None


def test_salary_nulls_every_negative_and_keeps_zero(spark):
    out = mapped(spark, ["-999999", "-0.5", "0", "€1,000"], salary_value)
    assert out == {"-999999": None, "-0.5": None, "0": 0.0, "€1,000": 1000.0}


def test_strip_whitespace_is_unicode_aware(spark):
    out = mapped(spark, ["  O'Neil\t", " Zoë-Ann ", "Smith", "", None],
                 strip_whitespace)
    assert out == {"  O'Neil\t": "O'Neil", " Zoë-Ann ": "Zoë-Ann",
                   "Smith": "Smith", "": "", None: None}


def test_canonical_labels_map_whole_values_only(spark):
    out = mapped(spark, ["FRA", " French ", "French", "fra", "Germany ", "France", None],
                 partial(canonical_labels, aliases=cfg.GEOGRAPHY_ALIASES))
    assert out == {"FRA": "France", " French ": "France", "French": "France",
                   "fra": "fra", "Germany ": "Germany", "France": "France", None: None}


def test_title_case_each_letter_run(spark):
    out = mapped(spark, [" male", "FEMALE ", "mALE", "anne-marie o'hara", None],
                 title_case_letters)
    assert out == {" male": "Male", "FEMALE ": "Female", "mALE": "Male",
                   "anne-marie o'hara": "Anne-Marie O'Hara", None: None}


def test_yes_no_flag(spark):
    out = mapped(spark, ["Yes", " no\t", "YES ", "1", "0", "Y", "true", "N/A", "", None],
                 yes_no_flag)
    assert out == {"Yes": 1, " no\t": 0, "YES ": 1, "1": None, "0": None, "Y": None,
                   "true": None, "N/A": None, "": None, None: None}


def test_null_tokens_exact_match_only(spark):
    out = mapped(spark, ["nan", "NaN", "None", "N/A", "", " nan", "Nan", "x"], null_tokens)
    assert out == {"nan": None, "NaN": None, "None": None, "N/A": None, "": None,
                   " nan": " nan", "Nan": "Nan", "x": "x"}


def test_age_band_edges(spark):
    fn = partial(right_closed_band, edges=cfg.AGE_EDGES, labels=cfg.AGE_LABELS)
    out = mapped(spark, [17, 18, 30, 31, 40, 41, 60, 61, 92, None], fn, "v int")
    assert out == {17: None, 18: "18–30", 30: "18–30", 31: "31–40", 40: "31–40",
                   41: "41–50", 60: "51–60", 61: "60+", 92: "60+", None: None}


def test_credit_band_edges(spark):
    fn = partial(right_closed_band, edges=cfg.CREDIT_EDGES, labels=cfg.CREDIT_LABELS)
    out = mapped(spark, [299, 300, 580, 581, 670, 671, 740, 741, 850, 851], fn, "v int")
    assert out == {299: None, 300: "Poor", 580: "Poor", 581: "Fair", 670: "Fair",
                   671: "Good", 740: "Good", 741: "Excellent", 850: "Excellent", 851: None}


def test_balance_band_edges(spark):
    fn = partial(right_closed_band, edges=cfg.BALANCE_EDGES, labels=cfg.BALANCE_LABELS)
    out = mapped(spark, [-5.0, -0.01, 0.0, 0.01, 50000.0, 50000.01, 150000.0, 2e6],
                 fn, "v double")
    assert out == {-5.0: None, -0.01: "0", 0.0: "0", 0.01: "0–50K", 50000.0: "0–50K",
                   50000.01: "50K–100K", 150000.0: "100K–150K", 2e6: "150K+"}


def test_activity_label_and_product_group(spark):
    out = mapped(spark, [0, 1, 2, None], lambda c: activity_label(c, cfg.ACTIVITY_LABELS),
                 "v int")
    assert out == {0: "Inactive", 1: "Active", 2: None, None: None}
    out = mapped(spark, [1, 2, 3, 4, None], lambda c: product_group(c, 3, "Three+"), "v int")
    assert out == {1: "1", 2: "2", 3: "Three+", 4: "Three+", None: None}


def test_round_half_even_and_percent_labels(spark):
    out = mapped(spark, [0.12345, 0.12355, 0.5, 1.0 / 3], lambda c: round_half_even(c, 4),
                 "v double")
    # Rates round as whole-column rounding of doubles does: scale, round half to even,
    # unscale.
    for v, r in out.items():
        assert r == float(np.round(v, 4))
    out = mapped(spark, [0.2037, 0.00049, 0.8589, 1.0, 0.0625, None], percent_label,
                 "v double")
    # 0.0625 is an exact tie at one decimal of a percent and rounds to even.
    assert out == {0.2037: "20.4%", 0.00049: "0.0%", 0.8589: "85.9%", 1.0: "100.0%",
                   0.0625: "6.2%", None: None}


def test_round_half_even_matches_scaled_rounding_on_many_ratios(spark):
    values = [n / d for d in range(1, 60) for n in range(0, d + 1)]
    rows = one_column(spark, values, "v double").select(
        "v", round_half_even(F.col("v"), 4).alias("r")).collect()
    assert all(r.r == float(np.round(r.v, 4)) for r in rows)
