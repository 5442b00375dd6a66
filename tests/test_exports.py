from collections import Counter

import pytest

from regtidy.plans import exports
from regtidy.plans.cleaning import cleaned_forms
from regtidy.sources.registry import read_registry
from tests.oracle import norm


def _ms(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("job", [exports.export_clean_csv, exports.export_clean_ndjson])
def test_clean_exports_round_trip(spark, mid_dir, job):
    back = job(spark, mid_dir)
    clean = cleaned_forms(spark, mid_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert _ms(back) == _ms(clean)


def test_json_rows_round_trip(spark, mid_dir):
    import datetime as dt
    import json

    clean = cleaned_forms(spark, mid_dir)
    kinds = [f.dataType.simpleString() for f in clean.schema]

    def back(v, kind):
        if v is None:
            return None
        if kind == "date":
            return dt.date.fromisoformat(v)
        if kind.startswith("timestamp"):
            return dt.datetime.fromisoformat(v)
        return v

    lines = [json.loads(r.linha) for r in exports.export_json_rows(spark, mid_dir).collect()]
    got = Counter(tuple(norm(back(v, k)) for v, k in zip(line, kinds)) for line in lines)
    assert got == _ms(clean)


@pytest.mark.parametrize("fmt", ["csv", "tsv", "psv", "ndjson", "parquet"])
def test_convert_round_trip(spark, mid_dir, fmt):
    back = exports.convert_registry(spark, mid_dir, fmt)
    pai = read_registry(spark, mid_dir, "pai")
    assert _ms(back) == _ms(pai)


def test_tricky_text_round_trip(spark, scratch_dir):
    from regtidy.sources import delimited

    # Made-up cell values that exercise quoting, null markers and separators.
    rows = [("a,b", None), ("", "NULL"), (" pad ", "_NULL"), ('say "hi"', "line\r\nbreak"), ("Ação 💩", "x->y")]
    df = spark.createDataFrame(rows, "a string, b string")
    for fmt in ("csv", "tsv", "psv", "ssv"):
        path = f"{scratch_dir}/{fmt}"
        delimited.write_delimited(df, path, fmt)
        assert _ms(delimited.read_delimited(spark, path, df.schema, fmt)) == _ms(df)


def test_records_are_parsed_once(spark, scratch_dir, capsys):
    from regtidy.sources import delimited

    df = spark.range(3).selectExpr("id", "'a' AS a", "'b' AS b")
    delimited.write_delimited(df, f"{scratch_dir}/once")
    delimited.read_delimited(spark, f"{scratch_dir}/once", df.schema).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # The file's records, the header's fields and each record's fields.
    assert plan.count("regexp_extract_all(") == 3
