"""Exact copies, near duplicates, repeated passages and repeated lines against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from reelscope.llm import components, exact_dedup, line_dedup, near_dedup, passages
from reelscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, kept string, line string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "extra", "extra", "extra") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.randint(50, 160)) for _ in range(12)]
    passage = rng.choices(words, k=45)
    found = [" ".join(b) for b in base]
    for b in base[:6]:
        for edits in (1, 2, 4, 9):
            near = list(b)
            for _ in range(edits):
                near[rng.randrange(len(near))] = "new"
            found.append(" ".join(near))
        found.append("  \t".join(b))
    found += [" ".join(b[:20] + passage + b[20:]) for b in base[6:9]]
    found += [None, "", " ", "\n", "one two", "one  two", "ONE two", "a b c d", "x " * 200, "é　é é"]
    rng.shuffle(found)
    return list(enumerate(found))


def test_exact_duplicates(spark, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact_dedup.exact_duplicates(frame(spark, texts), hash_all=True).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    kept = exact_dedup.drop_exact_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert kept.columns == frame(spark, texts).columns


def test_exact_duplicates_of_repeated_rows_and_null_ids(spark):
    rows = frame(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "d")])
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()}
    assert found == {(1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (2, 2, 1, True)}
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(rows).collect()) == ["a", "b", "c", "d"]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates(spark, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = near_dedup.near_duplicates(frame(spark, texts), shingle=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    kept = near_dedup.drop_near_duplicates(frame(spark, texts), shingle=size, percent=percent).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(component.values()))


def test_large_groups_are_joined_in_parts(spark, texts, monkeypatch):
    whole = near_dedup.near_duplicates(frame(spark, texts)).collect()
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 3)
    assert sorted(map(str, near_dedup.near_duplicates(frame(spark, texts)).collect())) == sorted(map(str, whole))


def test_connected_components(spark):
    edges = spark.createDataFrame([(9, 8), (8, 7), (7, 6), (6, 9), (3, 1), (3, 2), (5, 5)] + [(i, i + 1) for i in range(100, 160)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {9: 6, 8: 6, 7: 6, 6: 6, 3: 1, 2: 1, 1: 1} | dict.fromkeys(range(100, 161), 100)


def test_components_that_no_task_sees_whole(spark, monkeypatch):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 540)] + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    rng.shuffle(edges)
    expected = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
    for _ in expected:
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    monkeypatch.setattr(components, "BLOCK_EDGES", 4)
    batch_size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_size)
    spark.conf.set(batch_size, 2)
    try:
        found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()
    finally:
        spark.conf.set(batch_size, before)
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages(spark, texts):
    words = {i: (t or "").encode().split() for i, t in texts}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.doc_id: r for r in passages.remove_repeats(frame(spark, texts)).collect()}
    removed = 0
    for i, own in words.items():
        covered = {p for s in range(len(own) - 34) if seen[tuple(own[s : s + 35])] > 1 for p in range(s, s + 35)}
        kept = b" ".join(w for p, w in enumerate(own) if p not in covered).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), len(covered), kept)
        removed += len(covered)
    assert removed > 0


def test_repeated_lines(spark):
    line = "The quick brown fox jumps over"
    rows = [(1, f"{line}\n{line} it"), (2, f"The quick brown fix jumps over\n{line}t\nhe quick brown fox jumps over"), (3, None), (4, "short\nshort"), (5, f"\n{line}"), (6, ""), (7, "shore\n \n \nshort")]
    dropped = line_dedup.repeated_lines(frame(spark, rows))
    found = {(r.doc_id, r.line_no, r.kept_id, r.kept_line_no, r.edits) for r in dropped.collect()}
    assert found == {(2, 0, 1, 0, 1), (2, 1, 1, 0, 1), (2, 2, 1, 0, 1), (4, 1, 4, 0, 0), (5, 1, 1, 0, 0), (7, 3, 4, 0, 0)}
    left = {r.doc_id: r.text for r in line_dedup.drop_lines(frame(spark, rows), dropped).collect()}
    assert left == {1: rows[0][1], 2: "", 3: None, 4: "short", 5: "", 6: "", 7: "shore\n \n "}


def test_repeated_lines_against_all_pairs(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(12):
        base = "".join(rng.choices("abcd ", k=rng.randint(20, 26)))
        lines.append(base)
        for _ in range(4):
            at, kind = rng.randrange(len(base)), rng.randrange(3)
            lines.append(base[:at] + ("z" if kind else "") + base[at + (kind < 2) :])
    rng.shuffle(lines)

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    expected = {i for i, a in enumerate(lines) if a in lines[:i] or len(a) >= 20 and any(near(a, b) for b in lines[:i] if len(b) >= 20)}
    found = line_dedup.repeated_lines(frame(spark, list(enumerate(lines)))).collect()
    assert {r.doc_id for r in found} == expected


def test_empty_tables(spark):
    nothing = frame(spark, [(1, "x")]).where("false")
    for job in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, passages.remove_repeats, line_dedup.repeated_lines):
        assert job(nothing).count() == 0


def test_near_copies_are_told_by_id_and_text(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (5, text + " more"), (5, "a text of its own"), (None, text + " other"), (None, "another text"), (7, None), (7, ""), (8, text + " last")]
    kept = near_dedup.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len([t for _, t in found if t and t.startswith("w0")]) == 1
    assert sorted(map(str, (x for x in found if not (x[1] or "").startswith("w0")))) == sorted(map(str, [rows[2], rows[4], rows[5], rows[6]]))


def test_long_lines_are_compared_in_pieces(spark):
    line = "".join(random.Random(8).choices("abcdefgh ", k=100_000))
    rows = [(1, line), (2, line[:70_000] + line[70_001:]), (3, line[:20] + "x" + line[20:]), (4, line[:99_999] + "x"), (5, "x" + line[1:-1] + "x")]
    for size in (126, 127, 128, 129, 130, 193):
        rows += [(1000 * size, line[:size]), (1000 * size + 1, line[: size // 2] + line[size // 2 + 1 : size]), (1000 * size + 2, "x" + line[:size]), (1000 * size + 3, line[:size] + "x")]
    found = {r.doc_id for r in line_dedup.repeated_lines(frame(spark, rows)).collect()}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    assert found == {i for n, (i, a) in enumerate(rows) if any(near(a, b) for _, b in rows[:n])}


def test_columns_of_any_name_come_back_unchanged(spark):
    columns = "doc_id long, text string, _id string, _hash string, _lines string, _text_hash string, row string, id string, own_id string, lines string, text_key string"
    docs = spark.createDataFrame([(i, t, *"abcdefghi") for i, t in ((1, "one line\ntwo"), (2, "one line\ntwo"), (3, "three"))], columns)
    kept = [exact_dedup.drop_exact_duplicates(docs), near_dedup.drop_near_duplicates(docs), line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs))]
    for found in kept:
        assert found.columns == docs.columns and {tuple(r)[2:] for r in found.collect()} == {tuple("abcdefghi")}
    assert [found.count() for found in kept] == [2, 2, 3]


def test_common_shingles_come_last():
    sets = [np.array(s, "u8") for s in ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [2, 4], [2**63, 2**63 + 1, 2**63 + 2], [])]
    common = np.array([1, 2, 4, 2**63], "u8")
    found = near_dedup.first_of_each(sets, common, 50)
    assert [f.tolist() for f in found] == [[3, 5, 6, 7, 8, 9], [2, 4], [2**63 + 1, 2**63 + 2], []]
    assert [f.tolist() for f in near_dedup.first_of_each(sets[:1], common[:0], 80)] == [[1, 2, 3]]
