"""Every state of the registry under the change feed, against a replay message by message."""

from collections import Counter

import pytest

from regtidy.operators import feed as FD
from regtidy.operators import history as H
from regtidy.sources.registry import read_change_feed, read_registry
from tests.oracle import norm, spark_rows
from tests.test_patch_merge import _conv


def _replay(rows, messages, types):
    """(values, since, until) of all states; the values of a state are those of its row at that time."""
    seen, valid = set(), []
    for m in messages:
        action = (m["acao"] or "").strip(" ").lower()
        if m["seq"] not in seen and action in FD.ACTIONS:
            valid.append((m["alterado_em"], m["seq"], action, m))
        seen.add(m["seq"])
    open_, closed = {}, []
    for r in rows:
        open_.setdefault(r["id_paciente"], []).append([r, None])
    for at, _, action, m in sorted(valid, key=lambda v: v[:2]):
        key = m["id_paciente"]
        known = {v["coluna"]: v["valor"] for v in m["valores"] or [] if v["coluna"] in types and v["coluna"] not in ("id_paciente", "ordem")}
        if action == "delete":
            closed += [(r, since, at) for r, since in open_.pop(key, [])]
        elif open_.get(key):
            if known:
                closed += [(r, since, at) for r, since in open_[key]]
                open_[key] = [[{**r, **{c: types[c](v) for c, v in known.items()}, "updated_at": at}, at] for r, _ in open_[key]]
        elif action == "insert":
            open_[key] = [[{**dict.fromkeys(types), **{c: types[c](v) for c, v in known.items()}, "id_paciente": key, "updated_at": at}, at]]
    states = closed + [(r, since, None) for own in open_.values() for r, since in own]
    return Counter(tuple(norm(r[c]) for c in types) + (norm(a), norm(b)) for r, a, b in states if a != b or a is None)


@pytest.mark.parametrize("chunk", [1000, 7])
def test_history_matches_replay(spark, small_dir, monkeypatch, chunk):
    monkeypatch.setattr(H, "CHUNK", chunk)
    pai, feed = read_registry(spark, small_dir, "pai"), read_change_feed(spark, small_dir)
    types = {f.name: _conv(f.dataType.simpleString()) for f in pai.schema}
    want = _replay([r.asDict() for r in pai.collect()], [r.asDict(recursive=True) for r in feed.collect()], types)
    history = H.feed_history(pai, feed, "id_paciente", "ordem", "updated_at", "valido_de", "valido_ate")
    assert Counter(spark_rows(history)) == want
    now = history.filter("valido_ate IS NULL").drop("valido_de", "valido_ate", "updated_at")
    assert Counter(spark_rows(now)) == Counter(spark_rows(FD.upsert_feed(pai, feed, "id_paciente", "ordem").drop("updated_at")))


def test_values_lead_to_the_message_that_set_them(spark, small_dir):
    pai, feed = read_registry(spark, small_dir, "pai"), read_change_feed(spark, small_dir)
    types = {f.name: _conv(f.dataType.simpleString()) for f in pai.schema}
    present = {r.id_paciente for r in pai.select("id_paciente").collect()}
    want, seen = {}, set()
    messages = [r.asDict(recursive=True) for r in feed.collect()]
    for m in sorted(messages, key=lambda m: (m["alterado_em"], m["seq"])):
        action, key = (m["acao"] or "").strip(" ").lower(), m["id_paciente"]
        if m["seq"] in seen or action not in FD.ACTIONS:
            continue
        seen.add(m["seq"])
        if action == "delete":
            present.discard(key)
            want = {k: v for k, v in want.items() if k[0] != key}
        elif action == "insert" or key in present:
            present.add(key)
            for v in m["valores"] or []:
                c, text = v["coluna"], v["valor"]
                if c in types and c not in ("id_paciente", "ordem", "updated_at"):
                    lost = text is not None and types[c](text) is None
                    want[key, c] = (text, lost, m["seq"], m["origem"], m["alterado_em"])
    got = H.value_sources(pai, feed, "id_paciente", "ordem", "updated_at").collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want
    again = H.value_sources(pai, feed.unionByName(feed).repartition(5), "id_paciente", "ordem", "updated_at").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
