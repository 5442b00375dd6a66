"""Conversion between cell values and text."""

import datetime
import json
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy.functions.cells import typed_value
from regtidy.sources import delimited
from regtidy.sources.jsonlines import array_lines


def test_only_whole_values_convert(spark):
    cases = {
        T.DoubleType(): {"70": 70.0, "-1.5e2": -150.0, "70f": None, "12d": None, "": None, " 7": None, "NaN": None, "7\n": None},
        T.LongType(): {"70": 70, "+7": 7, "7.0": None, "12L": None},
        T.DateType(): {"2024-01-05": datetime.date(2024, 1, 5), "2024": None, "2024-01-05 xx": None, "2024-13-01": None},
    }
    for kind, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", typed_value(F.col("t"), kind).alias("v")).collect()
        assert {r.t: r.v for r in rows} == texts


def test_exports_keep_odd_texts(spark, scratch_dir):
    texts = ["NULL\n", "NULL", "_NULL", "a\u2028b", "a\u0085b", "", None, 'q"r', "x\ry", " s "]
    df = spark.createDataFrame([(i, t, float("nan") if i % 2 else 0.5) for i, t in enumerate(texts)], "i long, t string, d double")
    for fmt in ("csv", "tsv", "psv"):
        path = f"{scratch_dir}/{fmt}"
        delimited.write_delimited(df.coalesce(2), path, fmt, rows_per_file=3)
        back = delimited.read_delimited(spark, path, df.select("i", "t").schema, fmt)
        assert sorted((r.i, r.t) for r in back.collect()) == list(enumerate(texts))
    lines = [json.loads(r.value) for r in array_lines(df).collect()]
    assert [(i, t) for i, t, _ in lines] == list(enumerate(texts))
    assert all(d == ("NaN" if i % 2 else 0.5) for i, _, d in lines) and not any(isinstance(d, float) and math.isnan(d) for _, _, d in lines)
