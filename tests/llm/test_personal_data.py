"""Personal data against plain pattern searches; all addresses and numbers are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings, strategies as st

from lendaudit.llm.personal_data import KINDS, find_personal_data, pattern_spans, written
from tests.llm.cases import ODD_TEXTS, table, words


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
              (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
              (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
              (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a_.@12-+% (é", max_size=40) | st.lists(
    st.sampled_from(["4111111111111111", "+1 (202) 555-0123", "a.b@c.d", "_x@y.z", "10.0.0.255", "0001.2.3.4.5.6.7.8", "300.1.1.1", " ", "-", "x"])).map("".join))
def test_patterns_equal_plain_searches(text):
    assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    assert pattern_spans("a" * 300_000 + " 1" + "0" * 300_000 + " x") == []


def test_repeats_without_a_pattern_are_found(spark):
    texts = []
    for i in range(120):
        phone, card = f"({200 + i}) 555-{1000 + i}", "4111111111111111"
        texts.append(f"{words(30, i)} +1 {phone} {words(20, i + 500)} {card if i % 3 == 0 else ''} user{i}@mail.example {words(9, i)} v{i}.5 10.1.2.{i}")
    told = "+1 (202) 555-0123"
    texts += [f"Call {told} now. {words(20, 1)} or dial (202) 555-0123, {words(9, 2)}", f"{words(20, 1)} (202) 555-0123 {words(20, 3)}"]
    docs = table(spark, texts + ODD_TEXTS).withColumnRenamed("lang", "spans")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts + ODD_TEXTS):
        base, row = plain_spans(text or ""), got[i + 1]
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[1] == n for s in base) for n in range(4)]
        assert row.base_sha256 == hashlib.sha256(written(base).encode()).hexdigest()
        assert set(written(base).split(",")) <= set(row.spans.split(","))
        if i != 120:
            assert row.spans == written(base)
    start = texts[120].rindex("(202)")
    assert got[121].spans.split(",")[1:] == [f"phone:{start}:{start + 14}"]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_numbers_in_groups_are_linked_however_they_are_written(spark):
    told = [("+44 20 7946 0958", ["44 20 7946 0958", "020 7946 0958", "20.7946.0958", "20  7946  0958"]),
            ("4111 1111 1111 1111", ["4111.1111.1111.1111", "4111  1111  1111  1111"])]
    texts, wanted = [], []
    for number, others in told:
        for other in others:
            texts.append(f"Use {number} now. {words(20, len(texts))} or {other} again")
            kind, start = "card" if number[0] == "4" else "phone", texts[-1].rindex(other)
            wanted.append(f"{kind}:4:{4 + len(number)},{kind}:{start}:{start + len(other)}")
    texts += [f"{words(30, i)} +1 (202) 555-{1000 + i} {words(9, i)} 4111 1111 1111 1111 {words(20, i + 500)} v{i}.5 {i} of 1200" for i in range(120)]
    got = {r.doc_id: r.spans for r in find_personal_data(table(spark, texts)).collect()}
    assert [got[i + 1] for i in range(len(wanted))] == wanted
    assert all(got[i + 1] == written(plain_spans(texts[i])) for i in range(len(wanted), len(texts)))
