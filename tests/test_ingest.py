import json

from regtidy.plans import ingest
from regtidy.sources import deliveries as DV
from regtidy.sources.delimited import SEPARATORS
from tests.oracle import duck_rows

FIELDS = DV.DELIVERY_FIELDS


def _tokenize(text, sep):
    """Character-level brute-force parser: returns records as lists of (token, quoted), plus an unclosed flag."""
    records, fields, cur, quoted, in_q, i = [], [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_q:
            if ch == '"':
                if text[i + 1:i + 2] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_q = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"' and not cur:
            in_q, quoted = True, True
        elif text.startswith(sep, i):
            fields.append(("".join(cur), quoted))
            cur, quoted = [], False
            i += len(sep)
            continue
        elif ch in "\r\n":
            if ch == "\r" and text[i + 1:i + 2] == "\n":
                i += 1
            fields.append(("".join(cur), quoted))
            records.append(fields)
            fields, cur, quoted = [], [], False
        else:
            cur.append(ch)
        i += 1
    unclosed = in_q
    if cur or fields or quoted or unclosed:
        fields.append(("".join(cur), quoted))
        records.append(fields)
    while records and records[-1] == [("", False)]:
        records.pop()
    return records, unclosed


def _value(tok, quoted):
    if quoted:
        return tok
    if tok == "NULL":
        return None
    if tok.startswith("_") and tok.lstrip("_") == "NULL":
        return tok[1:]
    return tok


def _brute_force(files):
    good, bad = {}, set()
    for fid, fmt, text in files:
        if fmt in SEPARATORS:
            recs, unclosed = _tokenize(text, SEPARATORS[fmt])
            header = [_value(*t) for t in recs[0]]
            for n, rec in enumerate(recs[1:], start=1):
                last = n == len(recs) - 1
                if last and unclosed:
                    bad.add((fid, n, fmt, "unterminated_quote"))
                elif len(rec) != len(header):
                    bad.add((fid, n, fmt, "field_count"))
                else:
                    vals = [_value(*t) for t in rec]
                    good[(fid, n)] = tuple(vals[header.index(f)] if f in header else None for f in FIELDS)
        elif fmt == "ndjson":
            for n, line in enumerate(text.replace("\r\n", "\n").split("\n"), start=1):
                if not line.strip():
                    continue
                try:
                    obj = json.loads(line)
                    assert isinstance(obj, dict)
                except Exception:
                    bad.add((fid, n, fmt, "bad_json"))
                    continue
                good[(fid, n)] = tuple(_jtext(obj.get(f)) for f in FIELDS)
    return good, bad


def _jtext(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def test_parsers_match_brute_force(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        d = f"{data_root}/{sf}"
        _, files = duck_rows("SELECT DISTINCT file_id, formato, conteudo FROM remessa_arquivos", d, ["remessa_arquivos"])
        want_good, want_bad = _brute_force([f for f in files if f[1] != "json"])
        got = DV.parse_deliveries(spark.read.parquet(f"{d}/remessa_arquivos.parquet"))
        got_good = {(r.file_id, r.registro): tuple(r[f] for f in FIELDS)
                    for r in got[0].filter("formato <> 'json'").collect()}
        got_bad = {tuple(r) for r in got[1].filter("formato <> 'json'").collect()}
        assert got_bad == want_bad
        assert got_good.keys() == want_good.keys()
        assert got_good == want_good


def test_json_tables_match_brute_force(spark, mid_dir):
    _, files = duck_rows("SELECT DISTINCT file_id, conteudo FROM remessa_arquivos WHERE formato = 'json'", mid_dir,
                         ["remessa_arquivos"])
    want = {}
    for fid, text in files:
        doc = json.loads(text)
        for n, row in enumerate(doc["rows"], start=1):
            obj = dict(zip(doc["columns"], row)) if isinstance(row, list) else row
            want[(fid, n)] = tuple(_jtext(obj.get(f)) for f in FIELDS)
    got = {(r.file_id, r.registro): tuple(r[f] for f in FIELDS)
           for r in ingest.ingest_json_table_files(spark, mid_dir).collect()}
    assert got == want


def test_edge_files(spark):
    # Made-up delivered files: quoted line breaks, NULL markers, short rows, trailing blanks, an open quote.
    files = [
        (1, "csv", 'id_paciente,sexo,coluna_extra,\r\n"a\r\nb",NULL,x,\r\n_NULL,"NULL",y,\r\nshort\r\n\r\n\r\n'),
        (2, "psv", "sexo\U0001F4A9id_paciente\n\U0001F4A9k\n" + '"open\U0001F4A9z\n'),
    ]
    df = spark.createDataFrame([(f, "n", fmt, c) for f, fmt, c in files], "file_id long, nome string, formato string, conteudo string")
    good, bad = DV.parse_deliveries(df)
    g = {(r.file_id, r.registro): (r.id_paciente, r.sexo) for r in good.collect()}
    assert g == {(1, 1): ("a\r\nb", None), (1, 2): ("NULL", "NULL"), (2, 1): ("k", "")}
    assert {tuple(r) for r in bad.collect()} == {(1, 3, "csv", "field_count"), (2, 2, "psv", "unterminated_quote")}


def _parse(spark, *files):
    rows = [(i, "n", fmt, text) for i, (fmt, text) in enumerate(files)]
    good, bad = DV.parse_deliveries(spark.createDataFrame(rows, "file_id long, nome string, formato string, conteudo string"))
    return ({(r.file_id, r.registro): (r.id_paciente, r.sexo) for r in good.collect()},
            {(r.file_id, r.registro, r.motivo) for r in bad.collect()})


def test_quotes_and_carriage_returns_inside_fields_are_text(spark):
    # Made-up files with stray quotes and bare carriage returns.
    good, bad = _parse(
        spark,
        ("csv", 'id_paciente,sexo\na"b,M\nc,"d""e"\nf,g"\n'),
        ("ssv", "id_paciente;sexo\r\nx\ry;M\r\nz;\"p;q\"\r\n"),
    )
    assert good == {(0, 1): ('a"b', "M"), (0, 2): ("c", 'd"e'), (0, 3): ("f", 'g"'), (1, 1): ("x\ry", "M"), (1, 2): ("z", "p;q")}
    assert bad == set()


def test_incomplete_json_and_unknown_formats(spark):
    # Made-up files: a short row, text after an object, two objects on a line, a format nobody announced.
    good, bad = _parse(
        spark,
        ("json", '{"columns": ["id_paciente", "sexo"], "rows": [["a"], ["b", "M"], {"sexo": "F"}]}'),
        ("ndjson", '{"id_paciente":"a"} junk\n{"id_paciente":"b"}{"sexo":"M"}\n{"id_paciente":"c"}\n'),
        ("CSV", "id_paciente\na\n"),
        (None, "id_paciente\na\n"),
    )
    assert good == {(0, 1): ("a", None), (0, 2): ("b", "M"), (0, 3): (None, "F"), (1, 3): ("c", None)}
    assert bad == {(1, 1, "bad_json"), (1, 2, "bad_json"), (2, 0, "unknown_format"), (3, 0, "unknown_format")}


def test_delimited_fields_may_have_any_name(spark):
    files = spark.createDataFrame([(1, 'registro,a.b,x`y\n1,2,3\n4,"5\n')], "file_id long, conteudo string")
    good, bad = DV.parse_delimited(files, "csv", ("registro", "a.b", "x`y"))
    assert [tuple(r) for r in good.collect()] == [(1, 1, "1", "2", "3")]
    assert [tuple(r) for r in bad.collect()] == [(1, 2, "csv", "unterminated_quote")]
