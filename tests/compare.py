"""Order-insensitive comparison of a Spark result with reference rows."""

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def norm(v, digits=12):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        v = float(f"{v:.{digits}g}")
        return int(v) if v.is_integer() else v
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    return v


def rows(pdf: pd.DataFrame, digits=12):
    return sorted((tuple(norm(x, digits) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, ref_pdf: pd.DataFrame, digits=12):
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref_pdf.columns)
    g, w = rows(got, digits), rows(ref_pdf, digits)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w, (set(g) - set(w), set(w) - set(g))
