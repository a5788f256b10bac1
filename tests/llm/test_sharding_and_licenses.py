"""Shard placement and license notices, on rows that the tests build."""

import re
from collections import Counter

import pytest

from lendaudit.llm.license_texts import FULL_TEXTS
from lendaudit.llm.licenses import NOTICES, find_licenses
from lendaudit.llm.queries import shard_placement
from lendaudit.llm.sharding import lookup_table, place
from tests.llm.cases import ODD_TEXTS, table, words


def test_slots_are_shared_evenly_and_stay():
    names = [f"shard-{i}" for i in range(40)]
    full = lookup_table(names, 10_007)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    less = lookup_table(names[:17] + names[18:], 10_007)
    moved = sum(names[a] != (names[:17] + names[18:])[b] for a, b in zip(full, less) if a != 17)
    assert moved < 0.12 * 10_007
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_every_row_gets_the_shard_of_its_key(spark):
    names = ["a", "b", "c"]
    docs = table(spark, ODD_TEXTS * 40).withColumnRenamed("lang", "s").withColumnRenamed("source", "name")
    rows = place(docs.unionByName(docs), ["doc_id"], names, slots=1009).collect()
    shards = lookup_table(names, 1009)
    assert len(rows) == 80 * len(ODD_TEXTS) and all(names[shards[r.slot]] == r.shard and r.s == "en" for r in rows)
    assert len({(r.doc_id, r.shard) for r in rows}) == 40 * len(ODD_TEXTS)
    assert min(Counter(r.shard for r in rows).values()) > 0.2 * len(rows)
    assert place(docs.limit(0), ["doc_id"], names).count() == 0


def test_placed_documents_are_whole(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    placed = shard_placement(spark, small_folder)
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert sorted(placed.drop("slot", "shard").collect()) == sorted(docs.collect())


def test_notices_are_found_in_long_texts(spark):
    texts = [f"{words(40 + i, i)}.\n{notice}.\n{words(i * 7, 50 + i)}" for i, (_, notice) in enumerate(NOTICES)]
    texts += [words(300, 70 + i) for i in range(20)] + ["the MIT building was released under new management", *ODD_TEXTS]
    docs = table(spark, texts).withColumnRenamed("lang", "license").withColumnRenamed("source", "size")
    found = find_licenses(docs).collect()
    exact = {(r.doc_id, r.license) for r in found if r.contained == 1}
    assert exact == {(i + 1, name) for i, (name, _) in enumerate(NOTICES)}
    assert {r.doc_id for r in found} <= set(range(1, len(NOTICES) + 1))
    assert find_licenses(docs.limit(0)).count() == 0


def test_official_wordings_and_tags(spark):
    def gnu(name, version):
        return ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU " + name + " Public License as "
                "published by\n * the Free Software Foundation, either version " + version + " of the License, or\n * (at your option) any later version.")

    wanted = [
        (gnu("General", "3"), {"GPL-3.0"}), (gnu("General", "2"), {"GPL-2.0"}), (gnu("Lesser General", "2.1"), {"LGPL-2.1"}),
        (gnu("Lesser General", "3"), {"LGPL-3.0"}), (gnu("Affero General", "3"), {"AGPL-3.0"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", {"CC-BY-SA-3.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"", {"ISC"}),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is "
         "available at http://www.eclipse.org/legal/epl-2.0.", {"EPL-2.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;\n# SPDX-License-Identifier: Apache-2.0\n",
         {"GPL-2.0-only", "MIT", "Apache-2.0"}),
    ]
    found = find_licenses(table(spark, [f"{words(30, i)}\n{text}\n{words(30, 60 + i)}" for i, (text, _) in enumerate(wanted)]
                                + ["one two SPDX-License-Identifier: MIT\nthree SPDX-License-Identifier: ISC"])).collect()
    for i, (_, names) in enumerate(wanted):
        assert {r.license for r in found if r.doc_id == i + 1} == names
    assert {(r.license, r.first_word) for r in found if r.doc_id == len(wanted) + 1} == {("MIT", 2), ("ISC", 7)}


def test_full_texts_with_small_changes_are_found_where_they_start(spark):
    texts, wanted = [], set()
    for i, (name, text) in enumerate(FULL_TEXTS.items()):
        for version in range(3):
            own = text.split()
            for at in [3, len(own) // 2][:version]:
                own[at] = "changed"
            texts.append(f"{words(50 + 13 * i + version, i)} {' '.join(own)} {words(40, 90 + i)}")
            wanted.add((len(texts), name, 50 + 13 * i + version))

    def shingles(text):
        split = [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
        return {tuple(split[i:i + 3]) for i in range(len(split) - 2)}

    # Every text holds enough of its own license by direct comparison, and the texts without one hold little of any.
    assert all(len(shingles(FULL_TEXTS[name]) & shingles(texts[d - 1])) >= 0.9 * len(shingles(FULL_TEXTS[name])) for d, name, _ in wanted)
    half = [f"{words(30, i)} {text[:len(text) // 2].split(' ', 25)[-1]}" for i, text in enumerate(FULL_TEXTS.values())]
    found = {(r.doc_id, r.license, r.first_word) for r in find_licenses(table(spark, texts + half), list(FULL_TEXTS.items())).collect()}
    assert found == wanted


def test_an_input_column_named_shard_stays(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "mine"), (2, None)], "doc_id long, Shard string")
    place(rows, ["doc_id"], ["a", "b"]).write.parquet(f"{scratch_dir}/placed")
    got = spark.read.parquet(f"{scratch_dir}/placed")
    assert got.columns == ["doc_id", "Shard", "slot", "shard_"]
    assert {(r.doc_id, r.Shard) for r in got.collect()} == {(1, "mine"), (2, None)}
