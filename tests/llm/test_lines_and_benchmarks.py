"""Recurring lines and benchmark passages that the tests plant among clean documents."""

from collections import Counter
from math import log
from random import Random

from lendaudit.llm.decontamination import drop_contaminated, find_passages
from lendaudit.llm.line_templates import drop_recurring_lines
from tests.llm.cases import ODD_TEXTS, table, words


def test_recurring_lines_go_and_the_rest_stays(spark):
    own = [words(120, i).split("\n") for i in range(30)]
    texts = []
    for i, lines in enumerate(own):
        if i < 8:
            lines = [*lines[:2], f"Order {i * 17} shipped on day {i} from the main store", *lines[2:]]
        if 4 <= i < 12:
            lines = [*lines, f"all pages of this site are made by member{'abcdefgh'[i - 4]} for free use"]
        if i < 10:
            lines = [*lines, "see also"]
        texts.append("\n".join(lines))
    copies = [words(100, 500)] * 9
    docs = table(spark, texts + copies + ODD_TEXTS).withColumnRenamed("lang", "hash").withColumnRenamed("source", "lines")
    got = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert len(got) == len(texts + copies + ODD_TEXTS) and got[1].hash == "en"
    for i, lines in enumerate(own):
        assert got[i + 1].text == "\n".join(lines + ["see also"] * (i < 10))
    assert [got[31 + i].text for i in range(9)] == copies
    assert [got[40 + i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def one_line(n, seed):
    return words(n, seed).replace("\n", " ")


def test_a_shared_passage_goes_though_it_is_most_of_each_text(spark):
    passage = one_line(60, 900)
    own = [one_line(20, 910 + i) for i in range(7)]
    near = [one_line(30, 930 + i) for i in range(8)]
    copies = ["\n".join([*near, one_line(12, 950 + i)]) for i in range(6)]
    docs = table(spark, [f"{passage}\n{o}" for o in own] + copies)
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert [got[i + 1] for i in range(7)] == own
    assert [got[i + 8] for i in range(6)] == copies


def test_a_long_line_recurs_from_the_second_document_on(spark):
    passage, short = one_line(55, 800), one_line(12, 801)
    own = [one_line(200, 810 + i) for i in range(2)]
    near = [one_line(40, 830 + i) for i in range(8)]
    copies = ["\n".join([*near, one_line(12, 850 + i)]) for i in range(2)]
    docs = table(spark, [f"{o}\n{passage}\n{short}" for o in own] + copies + [passage])
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert [got[i + 1] for i in range(2)] == [f"{o}\n{short}" for o in own]
    assert [got[i + 3] for i in range(2)] == copies and got[5] == passage


def test_passages_are_found_wherever_they_start(spark):
    items = [words(n, 7000 + n) for n in range(8, 60)] + [words(400, 7999)]
    benchmark = spark.createDataFrame([*enumerate(items), (900, None), (901, ""), (902, "of the"), (903, items[5])], "item_id long, text string")
    texts, wanted = [], set()
    for i, item in enumerate(items):
        texts.append(f"{words(50 + i, i)} {item.upper() if i % 2 else item} {words(31, 100 + i)}")
        wanted.add((i + 1, i))
    changed = items[45].split()
    changed[1] = "other"
    texts.append(words(20, 5) + " " + " ".join(changed))
    wanted |= {(len(texts), 45), (6, 903)}
    docs = table(spark, texts + [words(300, 300 + i) for i in range(40)] + [" ".join(items[40].split()[:20]) + " " + words(40, 1)] + ODD_TEXTS)
    docs = docs.withColumnRenamed("lang", "item_id")
    found = find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted
    assert all(r.similarity > 0.99 and r.first_word == 50 + r.doc_id - 1 for r in found if r.doc_id <= len(items))
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in wanted}
    assert find_passages(docs, benchmark.limit(0)).count() == 0 and drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_changed_passages_and_short_items_are_found(spark):
    items = [words(50, 6000 + n) for n in range(120)] + ["who wrote zanzibar", "name seven unlikely rivers of qatar"]
    texts = []
    for i, item in enumerate(items[:120]):
        own = item.split()
        own[2 + i % 46] = "changed"
        texts.append(f"{words(40, i)} {' '.join(own)} {words(40, 200 + i)}")
    texts += [f"{words(9, 1)} Who wrote Zanzibar {words(9, 2)}", f"{words(30, 3)} name seven unlikely rivers of qatar", "who wrote", "who wrote other zanzibar"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = find_passages(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i + 1, i) for i in range(122)}


def similar_pairs(texts, items):
    """All (document, item) pairs with a similar passage, comparing each item with every place of each text."""
    def grams(own):
        return Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))

    known = [grams(item.lower().split()) for item in items]
    spread = Counter(g for one in known for g in one)
    def weigh(found):
        return sum(n * log(1 + len(items) / spread.get(g, 1)) for g, n in found.items())

    out = set()
    for d, text in enumerate(texts):
        own = text.lower().split()
        here = grams(own)
        for i, item in enumerate(known):
            if here.keys() & item.keys():
                size = len(items[i].split())
                best = max(weigh(a & item) / weigh(a | item) for a in (grams(own[s:s + size]) for s in range(max(len(own) - size, 0) + 1)))
                if best >= 0.8:
                    out.add((d + 1, i))
    return out


def test_edited_passages_are_found_as_by_comparing_everything(spark):
    rng = Random(4)
    items = [words(rng.randint(8, 150), 5000 + n) for n in range(250)]
    texts = []
    for i, item in enumerate(items):
        own = item.split()
        for _ in range(rng.randint(0, 1 + len(own) // 45)):
            at = rng.randrange(len(own))
            own[at:at + rng.randint(0, 1)] = rng.choice([["edited"], ["edited"], []])
        texts.append(f"{words(rng.randint(1, 60), i)} {' '.join(own)} {words(30, 300 + i)}")
    wanted = similar_pairs(texts, items)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(table(spark, texts), benchmark).collect()}
    assert 120 < len(wanted) < 250
    assert found <= wanted and len(found) >= 0.97 * len(wanted)


def test_lines_that_are_alike_only_by_chance_stay(spark):
    numbers = [" ".join(str(1000 * i + 7 * j) for j in range(5)) for i in range(6)]
    long = [" ".join(str(9000 * i + 31 * j) for j in range(22)) for i in range(2)]
    opening = one_line(11, 700)
    texts = [f"{words(60, 710 + i)}\n{n}" for i, n in enumerate(numbers)] + [f"{words(60, 720 + i)}\n{n}" for i, n in enumerate(long)]
    texts += [f"{words(60, 730 + i)}\n{opening} {one_line(9, 740 + i)}" for i in range(2)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, texts)).collect()}
    assert [got[i + 1] for i in range(len(texts))] == texts
