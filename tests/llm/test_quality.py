"""Quality rules against plain Python counts, and the forest on planted junk."""

import re

from hypothesis import given, settings, strategies as st
import pyarrow as pa

from lendaudit.llm import quality
from tests.llm.cases import ODD_TEXTS, table, words

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def counted(texts):
    got = quality.measure(pa.array(texts, pa.string()))
    return [tuple(int(got[c][i]) for c in quality.COUNTS) for i in range(len(texts))]


def test_counts_of_odd_texts():
    texts = [t for t in ODD_TEXTS if len(t or "") < 9000] + ["x y\nx y\n x y\n\nx y", " ".join("abcdefghi" * 3) + " # *"]
    assert counted(texts) == [plain_counts(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é\t", max_size=60), max_size=8))
def test_counts_of_random_texts(texts):
    assert counted(texts) == [plain_counts(t) for t in texts]


def test_junk_is_rejected_and_good_text_stays(spark):
    good = [words(60 + i % 90, i) for i in range(240)]
    junk = [" ".join(w + "%&$" for w in words(70, 900 + i).split()) for i in range(40)]
    docs = table(spark, good + junk + [None, "too short"]).withColumnRenamed("lang", "kept")
    labels = spark.createDataFrame([(i + 1, int(i < 240)) for i in range(0, 280, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert len(got) == 282
    assert sum(got[i].kept for i in range(1, 241)) >= 238
    assert not any(got[i].kept for i in range(241, 283))
    assert got[281].base_failed and got[281].n_words == 0
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = table(spark, [words(50, 1), "short"])
    assert [r.kept for r in quality.judge(docs, labels).orderBy("doc_id").collect()] == [True, False]
    assert quality.judge(docs.limit(0), labels).count() == 0
