"""The whole corpus pipeline on a small made-up corpus of which the result is known."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.cases import table, words


def line(n, seed):
    return words(n, seed).replace("\n", " ")


def test_known_corpus(spark, scratch_dir):
    passage, notice, boilerplate = line(40, 1), line(70, 2), "please share this page with all your friends today"
    clean = [words(90 + 7 * i, 100 + i) for i in range(30)]
    texts = [f"{t}\n{boilerplate}" if i < 12 else t for i, t in enumerate(clean)]        # 1 to 30 stay
    texts += [f"{line(60, 200 + i)}\n{notice}" for i in range(2)]                        # 31, 32 stay without the notice
    texts += [clean[20], clean[20] + " indeed", clean[21].upper()]                       # 33 to 35 are copies of 21 and 22
    texts += [f"{line(50, 210)} {passage} {line(50, 211)}"]                              # 36 holds a benchmark item
    texts += ["too short", "spam ham " * 50, None, ""]                                   # 37 to 40 fail the rules
    table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, line(30, 3))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, scratch_dir)
        assert out.columns == kept.columns, name
        path = f"{scratch_dir}/{name.replace(' ', '-')}"
        out.write.parquet(path)
        kept = spark.read.parquet(path)
    left = {r.doc_id: r.text for r in kept.collect()}
    groups = [{21, 33, 34}, {22, 35}]
    assert all(len(group & set(left)) == 1 for group in groups)
    assert set(left) - set().union(*groups) == set(range(1, 33)) - {21, 22}
    assert [left[i] for i in range(1, 13)] == clean[:12] and left[31] == line(60, 200)

    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
