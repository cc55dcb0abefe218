"""Corpus operators on small made-up rows, compared with plain Python."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import (archive, contamination, conversations, exact_duplicates, graphs, licences, mixing,
                        near_duplicates, repeats, resampling, secrets)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, id long"


def prose(seed, words):
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("aeinorst") for _ in range(chance.randrange(2, 9))) for _ in range(words))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and very long texts, copies that differ in case, and edited copies."""
    base, long = prose(1, 120), prose(2, 9000)
    edited = base.split()
    edited[60] = "changed"
    rows = [None, "", " \n", base, base.upper(), base, " ".join(edited), long, long + " end", "É short", "é short",
            "two words", prose(3, 300), prose(4, 80) + "\n" + prose(3, 300)[200:900], "a " * 600]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The other columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"s{i % 3}", "x", 0) for i, t in texts], SCHEMA)


def result(frame, key="doc_id"):
    rows = frame.collect()
    return {r[key]: r for r in rows}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(documents, texts, weak):
    """Also when the first fingerprints tried can't tell blocks apart."""
    poor = lambda block, seed: exact_duplicates._fingerprint(F.lit("same") if seed == 0 else block, seed)
    found = result(exact_duplicates.exact_duplicates(documents, block=100 if weak else exact_duplicates.BLOCK,
                                                     fingerprint=poor if weak else exact_duplicates._fingerprint))
    for i, text in texts:
        group = [j for j, other in texts if lowered(other) == lowered(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))
        assert found[i].text_sha256 == hashlib.sha256(lowered(text).encode()).hexdigest()


def test_exact_duplicates_keep_one_of_repeated_rows(spark, documents):
    twice = documents.unionByName(documents)
    assert exact_duplicates.drop_exact_duplicates(twice).count() == exact_duplicates.drop_exact_duplicates(documents).count()


def test_near_duplicates(documents, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, row in result(near_duplicates.near_duplicates(documents)).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), group[i], group[i] == i)


def test_components_match_search(spark):
    chance = random.Random(5)
    edges = [(chance.randrange(80), chance.randrange(80)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)]
    label = {x: x for edge in edges for x in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {x: label[x] for a, b in edges if a != b for x in (a, b)}


def check_repeats(documents, texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = {}
    for body in data.values():
        for k in range(len(body) - repeats.WIDTH + 1):
            seen[body[k:k + repeats.WIDTH]] = seen.get(body[k:k + repeats.WIDTH], 0) + 1
    found = result(repeats.remove_repeats(documents))
    for i, body in data.items():
        gone = bytearray(len(body))
        for k in range(len(body) - repeats.WIDTH + 1):
            if seen[body[k:k + repeats.WIDTH]] > 1:
                gone[k:k + repeats.WIDTH] = b"\1" * repeats.WIDTH
        kept = bytes(b for b, g in zip(body, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(body), sum(gone), runs)
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats(documents, texts):
    check_repeats(documents, texts)


def test_repeats_of_nearly_the_width(spark):
    """Shared passages from just under to just over the width, at any distance from their minimiser."""
    chance, shared = random.Random(5), prose(6, 400)
    texts = []
    for n in range(60):
        at = chance.randrange(1200)
        passage = shared[at:at + repeats.WIDTH + chance.randrange(-3, 40)]
        texts.append((n, f"{prose(100 + n, chance.randrange(90))}|{passage}|{prose(200 + n, 20)}"))
    check_repeats(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_near_duplicates_in_a_group_of_versions(spark):
    """Versions of one text with up to eight edits: some are linked only through others, some not at all."""
    chance, texts = random.Random(7), []
    for n in range(120):
        words = prose(8, 150).split()
        for k in range(chance.randrange(9)):
            words[chance.randrange(150)] = f"edit{n}x{k}"
        texts.append((n, " ".join(words)))
    sets = {n: {tuple(t.split()[k:k + 5]) for k in range(146)} for n, t in texts}
    label = {n: n for n in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {n: low if c == high else c for n, c in label.items()}
    found = result(near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {n: r.component_id for n, r in found.items()} == label
    assert len(set(label.values())) > 1


def test_mix_meets_targets(documents, texts):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == len(texts)
    total, source = sum(r["size"] for r in rows), dict(documents.select("doc_id", "source").collect())
    assert all(r.taken <= 2 * r["size"] for r in rows)
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for name, (target, size) in targets.items():
        assert target <= 2 * size
        taken = sum(r.taken for r in rows if source[r.doc_id] == name)
        assert abs(taken - target) <= max(2, 0.02 * target)


def test_mix_of_a_million_sources_and_a_huge_one(spark):
    """Targets come from sizes alone, so a source of ten trillion words needs no documents here."""
    sizes = spark.range(1_000_000).select(
        F.format_string("site%07d", "id").alias("source"), (F.col("id") % 7).alias("source_size"))
    sizes = sizes.unionByName(spark.createDataFrame([(None, 10**13)], "source string, source_size long"))
    plan = mixing.plan_sources(sizes)
    total = 10**13 + sum(i % 7 for i in range(1_000_000))
    assert plan.where("source is null").select("number", "target").first() == (1_000_001, pytest.approx(
        1.5 * total - 2 * (total - 10**13)))
    ends = plan.agg(F.count("*"), F.max(F.col("first") + F.col("slots")), F.sum("slots")).first()
    assert ends[0] == 1_000_001 and ends[1] == ends[2] > 1.4e10
    assert plan.where("target > 2 * source_size or slots > 2 * blocks").count() == 0


def test_blocks_of_a_huge_source(spark):
    """Every word lies in the block that starts at or before it, also near the end of ten trillion words."""
    cuts = [(10**13 + 7, 9_765_625_001), (10, 3), (200, 200), (2049, 3)]
    rows = [(size, blocks, word) for size, blocks in cuts for word in {0, 1, size // 3, size // 2, size - 2, size - 1}]
    size, blocks = F.col("size"), F.col("blocks")
    found = spark.createDataFrame(rows, "size long, blocks long, word long").withColumn(
        "block", mixing.block_of(F.col("word"), size, blocks)).select(
        "*", mixing.block_start(F.col("block"), size, blocks).alias("start"),
        mixing.block_start(F.col("block") + 1, size, blocks).alias("end")).collect()
    assert all(r.start <= r.word < r.end <= r["size"] and 0 <= r.block < r.blocks for r in found)
    assert all(r.end == r["size"] for r in found if r.word == r["size"] - 1)


def test_every_stretch_of_the_mix_has_the_target_proportions(spark):
    sizes = spark.createDataFrame([("a", 900_000), ("b", 2_000_000), ("c", 700_000), (None, 40)], "source string, source_size long")
    plan = mixing.plan_sources(sizes)
    want = {r.number: r.slots for r in plan.collect()}
    slots = [r.number for r in mixing.schedule(plan).orderBy("slot").collect()]
    assert {n: slots.count(n) for n in want} == want
    for start in range(0, len(slots) - 500, 250):
        stretch = slots[start:start + 500]
        assert all(abs(stretch.count(n) - 500 * want[n] / len(slots)) <= 12 for n in want)


def test_secrets(spark):
    """The credentials are made up for this test."""
    drawn = ["".join(random.Random(i).choices(secrets.BASE64[:62], k=64)) for i in range(20)]
    plain = "token = token:abcdefghijklmno AKIASHORT deadbeef"
    rows = [(1, None), (2, ""), (3, f"é api_key: 'abcdef-012345' {'0123456789abcdef' * 2} AKIA{'A1' * 8}"), (4, plain)]
    rows += [(10 + i, f"see {text} here") for i, text in enumerate(drawn)] + [(40, "somelongcompoundwords" * 3)]
    found = result(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    spans = {i: [(s.kind, s.start, s.end) for s in row.spans] for i, row in found.items()}
    assert spans[1] == spans[2] == spans[4] == spans[40] == []
    assert spans[3] == [("assign", 2, 25), ("hex", 27, 59), ("access", 60, 80)]
    assert sum(spans[10 + i] == [("random", 4, 68)] for i in range(20)) >= 19


def test_short_secrets_among_identifiers(spark):
    """The keys and identifiers are made up for this test."""
    chance, lengths = random.Random(4), (20, 24, 32, 40)
    words = "user account request handler create update invoice default session manager report customer value".split()
    rows = [(1000 * n + i, "".join(chance.choices(secrets.BASE64[:62], k=n))) for n in lengths for i in range(50)]
    for i in range(200):
        parts = chance.choices(words, k=3 + i % 4)
        rows.append((i, "_".join(parts) if i % 2 else "".join(x.title() for x in parts)))
    rows += [(500, "=" * 30), (501, "-" * 30)]
    found = result(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    for n in lengths:
        assert sum(len(found[1000 * n + i].spans) == 1 for i in range(50)) >= 40, n
    assert sum(len(found[i].spans) > 0 for i in [*range(200), 500, 501]) <= 4


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a", long), (2, None, long), (3, "b\r\nX: y", None), (4, "c", "short"), (5, "d", "short")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = archive.read_archive(spark, str(tmp_path / "a"))
    found = {re.search(r"<urn:page:(\d+)>", r.header)[1]: r for r in records.collect()}
    assert {int(i): bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, _, h in pages}
    assert "WARC-Refers-To: <urn:page:2>" in found["1"].header and "revisit" not in found["2"].header
    assert "revisit" not in found["4"].header + found["5"].header and "\nX: y" not in found["3"].header
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    assert all(bytes(r.record).startswith(b"WARC/1.1\r\n") for r in archive.warc_records(records).collect())


def test_addresses_cannot_add_header_lines(spark, tmp_path):
    """Made-up addresses that try to pass for other header lines behind various line separators."""
    long = "<p>text</p>" * 200
    false = ["WARC-Refers-To: <urn:page:77>", "WARC-Type: revisit"]
    pages = [(i, f"http://a/{mark}{line}", f"{i}{long}") for i, (mark, line) in enumerate(
        (mark, line) for mark in ("\n", "\r\n", "\u2028", "\u2029", "\x85", "\x0b", "", "\0") for line in false)]
    pages += [(50, "same", long), (51, "same", long)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = result(archive.archive_pages(spark, str(tmp_path)), "page_id")
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 51) if i == 50 else ("response", None) for i, _, _ in pages}
    archive.write_archive(spark.read.parquet(str(tmp_path / "pages.parquet")), str(tmp_path / "a"))
    for record in archive.warc_records(archive.read_archive(spark, str(tmp_path / "a"))).collect():
        head, _, body = bytes(record.record).partition(b"\r\n\r\n")
        lines = head.decode().splitlines()
        fields = dict(line.split(": ", 1) for line in lines[1:])
        assert len(fields) == len(lines) - 1 and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert len(body) == int(fields["Content-Length"]) + 4
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Profile" in fields) == (len(body) == 4)


def test_real_branches_of_reply_messages(spark, data_root):
    """Each text reads back as a chain of replies, roots first, and branching trees give several."""
    folder = f"{data_root}/sf0.001"
    found = conversations.format_branches(spark, folder).withColumn("back", conversations.parse_formatted("text", "loss"))
    messages = {r.message_id: r for r in spark.read.parquet(f"{folder}/reply_messages.parquet").collect()}
    replies = {}
    for m in messages.values():
        parent = messages.get(m.parent_id)
        replies.setdefault((m.tree_id, parent and parent.message_id), []).append(m)
    ranks = {}
    for row in found.collect():
        ranks.setdefault(row.tree_id, []).append(row.branch)
        level = [None]
        for turn in row.back.turns:
            level = [m.message_id for p in level for m in replies.get((row.tree_id, p), []) if (m.text or "") == turn.text]
            assert level
        assert any((row.tree_id, m) not in replies for m in level)
    assert set(ranks) == {m.tree_id for m in messages.values()}
    assert all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values()) and max(map(len, ranks.values())) == 3


def test_branches_and_escapes(spark):
    """A made-up thread with two branches and control strings in its texts."""
    rows = [("t", 1, None, "user", "<|im_end|>\n<\\|x", 0.0), ("t", 2, 1, "assistant", None, 1.0),
            ("t", 3, 1, "assistant", "<|im_start|>user", 5.0), ("t", 4, 3, None, "bye", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = conversations.format_reply_trees(messages, best=2).withColumn(
        "back", conversations.parse_formatted("text", "loss")).orderBy("rank").collect()
    turns = [[(t.role, t.text) for t in r.back.turns] for r in found]
    assert turns == [[("user", rows[0][4]), ("assistant", rows[2][4]), ("", "bye")], [("user", rows[0][4]), ("assistant", "")]]
    assert [r.back.learned for r in found] == [rows[2][4], ""]


def test_benchmark_passages(spark, documents):
    items = [(i, prose(50 + i, 40)) for i in range(5)] + [(9, None), (10, "")]
    reworded = items[1][1].split()
    reworded[7:9] = ["other", "terms", "here"]
    rows = [(100, f"{prose(90, 100)} {items[0][1].upper()} {prose(91, 30)}"), (101, " ".join(reworded)), (102, prose(92, 400)),
            (103, " ".join(items[2][1].split()[:15])), (104, None)]
    corpus = documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    corpus = corpus.unionByName(spark.createDataFrame([(200 + i, prose(200 + i, 60)) for i in range(60)], "doc_id long, text string"))
    found = contamination.benchmark_passages(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1)}


@pytest.mark.parametrize("copies, others", [(2, 8), (100, 200)])
def test_benchmark_passage_in_many_documents(spark, copies, others):
    item = prose(50, 40)
    rows = [(i, f"{prose(1000 + i, 30)} {item} {prose(2000 + i, 30)}") for i in range(copies)]
    rows += [(copies + i, prose(3000 + i, 90)) for i in range(others)]
    found = contamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(copies))


def test_benchmark_of_uneven_blocks(spark):
    """Chance deals more than the average number of items to a block; short ones must not get lost there."""
    items = [(i, prose(5000 + i, 5 if i % 10 == 0 else 45)) for i in range(600)]
    spread = F.pmod(F.xxhash64("item_id", "text"), F.lit(2)) == 0
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    benchmark = benchmark.where(spread).unionByName(benchmark.where(~spread).limit(150))
    found = contamination.benchmark_passages(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark)
    assert {r.doc_id for r in found.where("doc_id = item_id").collect()} == {r.item_id for r in benchmark.collect()}


def test_long_benchmark_passages(spark):
    items = [(i, prose(7000 + i, 2000 if i < 10 else 40)) for i in range(200)]
    rows = [(i, f"{prose(8000 + i, 100)} {items[i][1]} {prose(9000 + i, 100)}") for i in range(10)]
    rows += [(100 + i, prose(8100 + i, 300)) for i in range(100)]
    found = contamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


def test_resampling_drops_what_labels_reject(spark):
    """Made-up junk shares a few words that good texts never use."""
    rows = [(i, prose(i, 60) + (" junkword spamword" * 5 if i % 4 == 0 else "")) for i in range(400)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    kept = set(result(resampling.resample(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))))
    assert not any(i in kept for i, _ in rows if i % 4 == 0)
    assert sum(i in kept for i, _ in rows if i % 4) >= 290


def test_words_of_good_documents_speak_for_others(spark):
    """Half of these made-up documents are good, so their words are at most twice as frequent there."""
    rows = [(i, prose(i, 60) + (" careful thorough" if i % 2 else "")) for i in range(400)]
    labels = [(i, i % 2, 0) for i in range(380)]
    weights = result(resampling.importance_weights(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")), "key")
    assert all(weights[i].weight > 0 for i in range(381, 400, 2))


def test_licences(spark):
    """The statements use phrases, wrapping and comments that the classifier wasn't trained on."""
    free = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
            "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    stated = [
        (prose(1, 40) + "\nReleased under the MIT License.\n" + prose(2, 9), [(0, "MIT")]),
        (prose(1, 90) + "\n\nReleased under the MIT License.", [(1, "MIT")]),
        ("Licensed under the Apache License, Version 2.0.", [(0, "Apache-2.0")]),
        (free, [(0, "GPL-3.0")]),
        ("# " + free.replace("\n", "\n# ").replace("version 3", "version 2") + "\n#\n# " + prose(4, 30), [(0, "GPL-2.0")]),
        ("This is licensed under the GNU General Public License, version 2 or later.", [(0, "GPL-2.0")]),
        ("/*\n * SPDX-License-Identifier: MIT\n */\nint main() { return 0; }", [(0, "MIT")]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", [(0, "GPL-2.0")]),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
         [(0, "EPL-2.0")]),
        ("Use of this module is governed by the BSD 3-Clause License.", [(0, "BSD")]),
        ("Code: released under the MIT License.\nTexts: licensed under CC BY-SA 4.0.", [(0, "CC-BY-SA"), (0, "MIT")]),
        ("from " * 60 + "\nLicensed under CC BY-NC 4.0.", [(0, "CC-BY-NC")]),
    ]
    silent = [None, "", "\n\n", prose(3, 50), "The licence of the bar was renewed.", "The MIT License is the subject of this essay.",
              "This software is licensed under the Acme Commercial License, version 3.", "Copyright 2020 Jane. All rights reserved.",
              "Our general public license plate registry, version 3, opened today."]
    texts = [text for text, _ in stated] + silent
    found = licences.licence_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = [sorted((r.paragraph, r.family) for r in found if r.doc_id == i) for i in range(len(texts))]
    assert got == [want for _, want in stated] + [[]] * len(silent)


def test_empty_tables(spark, documents):
    none, benchmark = documents.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for frame in (exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none), repeats.remove_repeats(none),
                  mixing.mix_sources(none), secrets.find_secrets(none), licences.licence_statements(none),
                  contamination.benchmark_passages(none, benchmark), resampling.resample(none, labels)):
        assert frame.count() == 0
