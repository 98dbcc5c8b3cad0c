import itertools
import random

from cadence.llm.components import components
from cadence.llm.shingle_join import shingle_groups

WORDS = " \t\n\x0b\x0c\r"


def expected_groups(docs, size=5, percent=80):
    """Group and links of every (id, text), comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in WORDS:
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[i] = runs
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in sets:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


def made_up_docs(seed, families, copies):
    """Invented texts: families of edited copies, a passage that many quote, and odd texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    passage = rng.choices(words, k=30)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "Café au lait", "café au lait"]
    for _ in range(families):
        base = rng.choices(words, k=rng.choice([4, 6, 12, 40, 90, 250]))
        if rng.random() < 0.6:
            base = base[:20] + passage + base[20:]
        for _ in range(rng.randint(1, copies)):
            edited = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", " \t"]).join(edited))
    return list(enumerate(texts))


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


def test_equal_to_comparing_all_pairs(spark):
    docs = made_up_docs(3, 60, 7)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string")
    assert found(shingle_groups(table)) == expected_groups(docs)


def test_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("cadence.llm.shingle_join.BLOCK", 7)
    docs = made_up_docs(5, 3, 45)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(shingle_groups(table)) == expected_groups(docs)


def test_frequent_shingles_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr("cadence.llm.shingle_join.PART", 1.0)
    monkeypatch.setattr("cadence.llm.shingle_join.SEEN", 5)
    monkeypatch.setattr("cadence.llm.shingle_join.FREQUENT", 40)
    docs = made_up_docs(8, 50, 7)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(shingle_groups(table)) == expected_groups(docs)


def test_empty_table(spark):
    assert shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    expected = {k: 0 for k in range(41)} | {100: 100, 101: 100}
    assert {r.id: r.component for r in components(edges).collect()} == expected
