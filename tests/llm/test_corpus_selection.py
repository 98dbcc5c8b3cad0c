"""Quality rules, mixing, sharding and decontamination on rows made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from cadence.llm.boosted_trees import fit
from cadence.llm.decontamination import benchmark_leaks
from cadence.llm.edit_search import EditIndex, edits_within
from cadence.llm.mixing import mix_sources
from cadence.llm.quality_rules import judge_quality, learn_quality
from cadence.llm.sharding import fill, shard_corpus, smallest_capacity

DOCS = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n, seed=1):
    """Invented documents, with nulls, empty texts, copies and one very long text."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "é#ö <b>|x", "a b\n\na b\n a b\nc"] + [
        " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 90))) for _ in range(n - 8)]
    texts += [texts[9]] * 2 + ["lang " * 20_000]
    return [(i, t, "en", rng.choice(["b", "a", "é", None])) for i, t in enumerate(texts)]


def counted(text):
    words, lines, seen = WORD.findall(text or ""), 0, set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    windows = {}
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k:k + 5]), []).append(k)
    again = {k + i for places in windows.values() if len(places) > 1 for k in places for i in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(again)


def test_document_statistics_and_verdicts(spark):
    docs = made_up(120)
    labels = [(i, int(i % 3 > 0), 0) for i, *_ in docs] + [(None, 1, 0), (5, None, 0), (10**9, 1, 0)]
    table = spark.createDataFrame(docs, DOCS)
    trees = learn_quality(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {r.doc_id: r for r in judge_quality(table, trees).collect()}
    assert len(rows) == len(docs)
    for i, text, *_ in docs:
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_quality_rules_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    table = spark.createDataFrame(made_up(20), DOCS)
    assert judge_quality(table.limit(0), learn_quality(table.limit(0), none)).count() == 0
    assert judge_quality(table, learn_quality(table, none)).count() == 20


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(4)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] < 0.5) ^ (rng.random(3000) < 0.1)).astype(int)
    trees = fit(rows[:2000], labels[:2000], [-1, 0, 1])
    assert ((trees.scores(rows[2000:]) > 0) == labels[2000:]).mean() > 0.85
    grid = np.repeat(rows[:50], 20, axis=0)
    for feature, sign in ((0, -1), (2, 1)):
        moved = grid.copy()
        moved[:, feature] = np.tile(np.linspace(0, 1, 20), 50)
        assert (sign * np.diff(trees.scores(moved).reshape(50, 20), axis=1) >= -1e-12).all()


def test_mix_meets_its_targets(spark):
    docs = made_up(400)[:-1]
    rows = {r.doc_id: r for r in mix_sources(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(rows) == len(docs)
    sizes, taken = {}, {}
    for i, text, _, source in docs:
        assert rows[i].size == len(WORD.findall(text or "")) and rows[i].taken <= 2 * rows[i].size
        sizes[source] = sizes.get(source, 0) + rows[i].size
        taken[source] = taken.get(source, 0) + rows[i].taken
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, total = dict(zip(order, itertools.cycle((5, 2, 1)))), 1.5 * sum(sizes.values())
    level = 0.0
    for limit in sorted(order, key=lambda s: 2 * sizes[s] / weight[s]):  # fill up from the source that is full first
        full = [s for s in order if 2 * sizes[s] / weight[s] < 2 * sizes[limit] / weight[limit]]
        level = max(level, (total - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full))
    target = {s: min(2 * sizes[s], weight[s] * level) for s in order}
    assert sum(target.values()) == pytest.approx(total)
    for i, _, _, source in docs:
        assert rows[i].target == pytest.approx(target[source]) and abs(taken[source] - target[source]) <= 90
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_are_as_even_as_the_order_allows(spark):
    docs = made_up(300)
    rows = shard_corpus(spark.createDataFrame(docs, DOCS), 7).collect()
    texts = {i: text or "" for i, text, *_ in docs}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id].encode()) + 8 for r in rows)
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == len(set(texts.values()))
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert max(sum(r.size for r in own) for own in by_shard.values()) == 8 + len("lang ") * 20_000
    assert shard_corpus(spark.createDataFrame([], DOCS)).count() == 0


def cut_anywhere(sizes, shards):
    """The (largest shard, largest shard of several sizes) of every way to cut the ordered sizes."""
    for cut in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        parts = [sizes[a:b] for a, b in itertools.pairwise([0, *cut, len(sizes)])]
        yield max(map(sum, parts)), max((sum(part) for part in parts if len(part) > 1), default=0)


def test_smallest_capacity_is_the_least_that_fits():
    rng = random.Random(2)
    for _ in range(80):
        sizes, shards = [rng.choice([rng.randrange(8, 60), 200]) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        capacity = smallest_capacity(sizes, shards)
        starts = fill(sizes, capacity)
        parts = [sizes[a:b] for a, b in itertools.pairwise([*starts, len(sizes)])]
        ways = list(cut_anywhere(sizes, shards))
        assert len(starts) <= shards and max(map(sum, parts)) == min(largest for largest, _ in ways)
        assert max((sum(part) for part in parts if len(part) > 1), default=0) <= min(several for _, several in ways)


@pytest.mark.parametrize("copies", [1, 300])
def test_shards_stay_even_beside_a_much_copied_text(spark, copies):
    rng = random.Random(7)
    texts = ["copied " * 20] * copies + [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 40))) for _ in range(600)]
    rows = shard_corpus(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    sizes, of_text = [0] * 24, {}
    for r in rows:
        sizes[r.shard] += r.size
        of_text.setdefault((r.text_crc32, r.shard), []).append(r.size)
    copied = max(sum(own) for own in of_text.values())
    others = sorted(sizes)[:-1] if copies > 1 else sizes
    assert min(sizes) > 0 and max(sizes) == max(copied, max(others))
    assert max(others) < 1.15 * sum(others) / len(others)


def edits(a, b):
    """Edits that turn a into part of b, row by row."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return min(row)


def test_edit_distance_to_a_part_of_a_text():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 90))
        assert edits_within(a, b) == edits(a, b)


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(2000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(8, 60)))) for k in range(60)] + [(60, None), (61, ""), (62, "two words")]
    docs, expected = [(0, None, "en", "a"), (1, "", "en", "a"), (2, "two words", "en", "a")], {(2, 62)}
    for k, text in items[:60]:
        own = text.split(" ")
        own[len(own) // 2] = own[len(own) // 2].upper() + "x"
        docs.append((10 + k, " ".join(rng.choices(words, k=rng.randrange(50)) + own + rng.choices(words, k=30)), "en", "a"))
        docs.append((100 + k, " ".join(rng.choices(words, k=80)), "en", "a"))
        expected.add((10 + k, k))
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_repeats_are_found_however_their_edits_are_spread():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=rng.choice((4, 8, 16, 32, 59)))) for _ in range(150)]
    texts = []
    for item in items:
        own, limit = list(item), len(item) // 10
        for k in range(limit):  # one edit in every tenth of the item
            at = (2 * k + 1) * len(item) // (2 * limit)
            own[at] = rng.choice(("", "x", own[at] + "x", "é"))
        texts.append(" ".join(rng.choices(words, k=rng.randrange(9))) + " " + "".join(own) + " " + " ".join(rng.choices(words, k=9)))
    found = {(text, item): n for text, item, n in EditIndex(list(enumerate(items)), 10).search(texts)}
    # Edits may leave two spaces, which count as one.
    least = {(k, k): edits(item, " ".join(text.split())) for k, (item, text) in enumerate(zip(items, texts))}
    assert {pair: n for pair, n in found.items() if pair in least} == {pair: n for pair, n in least.items() if 10 * n <= len(items[pair[0]])}
    assert len(found) >= 140


def test_short_items_and_scripts_without_spaces():
    items = ["cat", "Who was Ada?", "photosynthesis", "水の沸点は何度ですか", "猫", "น้ำเดือดที่อุณหภูมิเท่าไร"]
    texts = ["A category.", "The Cat!", "(who  was\nADA?)", "on photosyntesis, briefly", "問題：水の沸点は何度でしょうか。", "問題：水の沸点は何度ですか？", "黒猫だ",
             "ถาม น้ำเดือดที่อุณหภูมิเท่าใด", None, ""]
    found = set(EditIndex(list(enumerate(items)), 10).search(texts))
    assert found == {(1, 0, 0), (2, 1, 0), (3, 2, 1), (5, 3, 0), (6, 4, 0), (7, 5, 2)}


def test_pipeline_stages_take_each_row_by_itself(spark, scratch):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(40)]
    # Rows without an id, rows that repeat id and text, and other texts under one id.
    rows = [(None if k < 8 else 7 if k < 16 else k, text, "en", "ab"[k % 2]) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[16:24] * 2 + rows[:2], DOCS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, texts[0]), (2, texts[9])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    good = corpus_pipeline.keep_good(spark, docs, scratch)
    assert sorted(map(str, good.collect())) == sorted(map(str, docs.collect()))
    single = corpus_pipeline.keep_one_of_each(spark, good, scratch)
    assert sorted(map(str, single.collect())) == sorted(map(str, spark.createDataFrame(rows, DOCS).collect()))
    clean = corpus_pipeline.keep_unleaked(spark, single, scratch)
    assert sorted(r.text for r in clean.collect()) == sorted(set(texts) - {texts[0], texts[9]})
    copies = [r.text for r in corpus_pipeline.mix(spark, clean.unionAll(clean), scratch).collect()]
    assert max(map(copies.count, texts)) <= 4 and abs(60 * len(copies) - 1.5 * 60 * 76) <= 4 * 60


def test_pipeline_keeps_columns_that_share_a_name_with_its_own(spark, scratch):
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(60)]
    names = ["row", "digest", "key", "copy", "copies", "at", "id", "component_id", "kept", "first", "size"]
    rows = [(k, text, "en", "ab"[k % 2], *[f"{name}{k}" for name in names]) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} string" for name in names))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert {tuple(r) for r in docs.collect()} <= set(rows), name
    shards = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in shards} == {r.doc_id for r in docs.collect()} and len(shards) == docs.count()
    assert {r.shard for r in shards} <= set(range(24)) and len({(r.shard, r.slot) for r in shards}) == len(shards)
