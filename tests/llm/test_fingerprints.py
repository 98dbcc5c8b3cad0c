import random

import xxhash

from cadence.llm.fingerprints import _grids, _spanning_links, fingerprint, near_fingerprints
from tests.llm.test_shingle_join import made_up_docs


def expected_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(prints, bits=3):
    """The smallest id reachable from each id, comparing all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_fingerprints_of_pieces_equal_those_of_whole_texts(monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "Bc", "déjà", "w\n", "x\t\ty"], k=n)) for n in (0, 1, 2, 3, 4, 50, 400)]
    for piece in (1, 7, 1 << 20):
        monkeypatch.setattr("cadence.llm.fingerprints.PIECE", piece)
        assert [fingerprint(text) for text in texts] == [expected_print(text) for text in texts]


def test_groups_equal_those_of_all_pairs(spark):
    docs = made_up_docs(3, families=40, copies=5)
    rows = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, component string")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_fingerprints(rows).collect()}
    prints = {i: expected_print(text) for i, text in docs}
    low = expected_components(prints)
    assert found == {i: (prints[i], low[i]) for i in prints}
    assert any(low[i] != i and prints[low[i]] != prints[i] for i in prints)


def test_large_cells_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("cadence.llm.fingerprints.BLOCK", 4)
    docs = made_up_docs(4, families=6, copies=30)
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    low = expected_components({i: expected_print(text) for i, text in docs})
    assert {r.doc_id: r.component_id for r in near_fingerprints(rows).collect()} == low


def test_every_close_pair_shares_a_grid_cell():
    from cadence.llm.fingerprints import _counts_of
    import numpy as np
    rng = random.Random(1)
    for bits in (1, 2, 3, 5):
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), bits):
                b ^= 1 << bit
            points = _counts_of(np.array([a, b], np.uint64)).tolist()
            assert (points[0] ^ points[1]).bit_count() <= bits
            assert any(points[0] & grid % (1 << 64) == points[1] & grid % (1 << 64) for grid in _grids(bits))


def test_links_between_blocks_leave_out_those_within():
    import numpy as np
    left, right = np.array([0, 1], np.uint64), np.array([1 << 40, (1 << 40) + 1], np.uint64)
    assert len(_spanning_links([left], 1)) == 1
    assert len(_spanning_links([left, right], 1)) == 2


def test_rows_without_an_id_text_or_partner(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (9, None), (8, " \n"), (None, "q r s t u v")],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_fingerprints(rows).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (3, 3), (8, 8), (9, 8)]
    assert near_fingerprints(rows.limit(0)).count() == 0
