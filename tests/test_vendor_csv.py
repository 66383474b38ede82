"""Vendor CSV files on disk: header unification, typed reading and vectors."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.ml.linalg import SparseVector

from comove.operators.features import to_ml_vector, unpack_vector
from comove.sources.vendor_csv import read_clean_quotes

# Quotes below are made up for the test.
NUMERIC = """Date,Adj Close,Close,High,Low,Open,Volume
2020-01-02,1.0,1100.5,1110.0,1090.0,1095.0,31880000
2020-01-03,1.0,1120.0,1125.0,1099.0,1100.5,
2020-01-06,1.0,1089.0,1121.0,1080.0,1120.0,950500
"""

TEXT = '''Date,Price,Open,High,Low,Vol.,Change %
01/06/2020,"1,089.00","1,120.00","1,121.00","1,080.00",950.5K,-2.77%
01/03/2020,"1,120.00","1,100.50","1,125.00","1,099.00",,1.77%
01/02/2020,"1,100.50","1,095.00","1,110.00","1,090.00",31.88M,0.50%
'''


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


# The same three days with a ticker in the header (its letters spell a column name) and another column order.
DECORATED = """"('Volume', '^Open')","('Open', '^Open')","('Low', '^Open')","('High', '^Open')","('Close', '^Open')","('Adj Close', '^Open')","('Date', '')"
31880000,1095.0,1090.0,1110.0,1100.5,1.0,2020-01-02
,1100.5,1099.0,1125.0,1120.0,1.0,2020-01-03
950500,1120.0,1080.0,1121.0,1089.0,1.0,2020-01-06
"""


def test_files_with_other_headers_and_column_orders_read_to_the_same_quotes(spark):
    root = tempfile.mkdtemp(prefix="vendor-")
    _write(root, "raw/s&p_500/a.csv", NUMERIC)
    _write(root, "raw/s&p_500/b+é.csv", DECORATED)
    _write(root, "raw/s&p_500/S&P 500 Historical Data.csv", TEXT)
    _write(root, "raw/s&p_500/backup/old.csv", NUMERIC)
    _write(root, "raw/s&p_500/notes.csv", "Date,Remark\n2020-01-02,none\n")
    found = {}
    for r in read_clean_quotes(spark, root).collect():
        assert r["series"] == "s&p_500"
        found.setdefault(r["file_path"], []).append(tuple(r)[3:])
    assert set(found) == {f"raw/s&p_500/{n}.csv" for n in ("a", "b+é", "S&P 500 Historical Data")}
    expected = [
        (dt.date(2020, 1, 2), 1095.0, 1110.0, 1090.0, 1100.5, 31880000.0),
        (dt.date(2020, 1, 6), 1120.0, 1121.0, 1080.0, 1089.0, 950500.0),
    ]
    for rows in found.values():
        assert sorted(rows) == expected


def test_columns_far_to_the_right_are_read(spark):
    root = tempfile.mkdtemp(prefix="vendor-")
    extra = lambda value: ",".join([value] * 40)
    lines = [f'{extra("More") if i == 0 else extra(chr(34) + "a, ""b""" + chr(34))},{line}' for i, line in enumerate(NUMERIC.splitlines())]
    _write(root, "raw/wide/a.csv", "\n".join(lines))
    assert sorted(r.close for r in read_clean_quotes(spark, root).collect()) == [1089.0, 1100.5]


def test_vectors_round_trip_with_real_values(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0, 0.0, 0.5],)], ["features"])
    vec = to_ml_vector(df)
    out = unpack_vector(vec, "features", ("c", "h", "l", "o", "v")).collect()[0]
    assert [out[n] for n in ("c", "h", "l", "o", "v")] == [0.0, 0.0, 0.0, 0.0, 0.5]
    sparse = spark.createDataFrame([(SparseVector(3, {2: 1.0}),)], ["v"])
    row = unpack_vector(sparse, "v", ("a", "b", "c")).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (0.0, 0.0, 1.0)
