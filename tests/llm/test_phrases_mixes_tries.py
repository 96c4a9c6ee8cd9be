"""Collocations, source mixes and prefix tries against plain Python, with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from talkreach.llm.collocations import collocations, score
from talkreach.llm.mixing import mixed, mixed_texts
from talkreach.llm.prefix_trie import prefix_trie

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_collocations(rows, length, least, covered, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, length + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases, own = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= covered * a for b in around):
                s, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                own.append((-s, -a, " ".join(p).encode(), left, right))
        found += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(own)[:top])]
    return sorted(found)


@pytest.mark.parametrize("length, least, covered, top", [(3, 3, 50, 2000), (2, 2, 50, 7), (5, 3, 80, 2000)])
def test_collocations_equal_plain_counts(spark, length, least, covered, top):
    rng = random.Random(length)
    words = ["a", "A", "b", "É", "é", "one", "Two", "x-y", " ", "日本"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    rows = [(rng.choice(["en", "und", None]), t) for t in [*texts, None, "", " .. ,", "a " * 3000, texts[0], texts[0]]]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    got = collocations(docs, length, least, covered, top)
    assert sorted(tuple(r) for r in got.collect()) == brute_collocations(rows, length, least, covered, top)
    assert collocations(docs.limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(a, left, right) for a in (10, 3 * 10**9 + 1, 10**15 - 1) for left, right in ((a, a), (a + 1, 3 * a), (9 * a, a + 7))]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(score("a", "l", "r")).collect()
    assert [r[0] for r in got] == [1000000 * a * a // (left * right) for a, left, right in rows]


def test_sources_give_their_targets_and_no_more_than_they_may(spark, words):
    sizes = {"big": [400] * 30, "small": [5, 7, 11], None: [100, 1, 40], "idle": [50], "blank": [0, 0]}
    texts = [(k, s, " \n" * (j % 2) + words(n)) for k, (s, j, n) in enumerate((s, j, n) for s, own in sizes.items() for j, n in enumerate(own))]
    docs = spark.createDataFrame([(*t, 1) for t in texts] + [(99, "big", None, 1)], "doc_id long, source string, text string, size long")
    weights = spark.createDataFrame([("big", 1), ("small", 2), (None, 1), ("blank", 5), ("other", 9)], "source string, weight int")
    rows = mixed(docs, weights).collect()
    total = sum(map(sum, sizes.values()))
    targets = {"small": 3 * 23, None: 3 * 141, "idle": 0, "blank": 0, "big": total - 3 * 23 - 3 * 141}
    assert {r.source: r.target for r in rows} == pytest.approx(targets)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sum(sizes[r.source])
    assert taken == {s: round(t) for s, t in targets.items()}
    assert sorted(map(str, rows)) == sorted(map(str, mixed(docs.repartition(7), weights).collect()))
    given, known = Counter(), dict((k, t) for k, _, t in texts)
    for r in mixed_texts(docs, weights).collect():
        given[r.source] += len(r.text.split())
        assert known[r.doc_id].startswith(r.text)
    assert +given == +taken
    assert mixed(docs.limit(0)).collect() == [] and {r.taken for r in mixed(docs.where("source = 'blank'")).collect()} == {0}


def test_even_mixes_of_other_sizes(spark, words):
    docs = spark.createDataFrame([(k, "ab"[k % 4 == 0], words(k + 1)) for k in range(40)], "doc_id long, source string, text string")
    rows = mixed(docs, share=10.0, epochs=2.5).collect()
    assert all(r.taken <= 3 * r.size for r in rows) and sum(r.taken for r in rows) == pytest.approx(2.5 * 820, abs=2)
    half = mixed(docs, share=0.5, seed=1).collect()
    assert sum(r.taken for r in half) == 410 and half != mixed(docs, share=0.5, seed=2).collect()


def brute_trie(conversations):
    members, turns = defaultdict(list), {c: sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in v) for c, v in conversations.items()}
    turns = {c: [(r, x) for _, r, x in v] for c, v in turns.items()}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children, leaves, saved, rows = Counter(k[:-1] for k in members if k), Counter(), Counter(), []
    for k, own in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(own) - 1) * len(k[-1][1].encode()) if k else 0
    for k, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(k))
        rows.append((min(own), len(k), min(members[k[:-1]]) if k else None, len(own), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_plain_grouping(spark):
    # The chat turns are made up for this test.
    rng, conversations = random.Random(4), {}
    for c in [*range(-20, 400), *range(10**12, 10**12 + 9000)]:
        said = ["hello", "Grüß Gott", None, "", f"own {c}"] if c < 10**12 else ["hello"]
        conversations[c] = [(k or None, ("user", "assistant", None)[k % 3], rng.choice(said)) for k in range(rng.choice([0, 1, 2, 3, 8]) if c < 10**12 else 2)]
    conversations[401] = [(k, "user", "and so on") for k in range(150)]
    rows = [(c, *t, 1) for c, said in conversations.items() for t in said] + [(None, 1, "user", "lost", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long").repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = brute_trie(conversations)
    for cells in (1 << 22, 1 << 12):  # the small sketch is crowded, so few nodes are proven single
        assert sorted((tuple(r) for r in prefix_trie(turns, ids, cells).collect()), key=str) == want
    assert prefix_trie(turns.limit(0)).collect() == []
    assert [tuple(r)[:6] for r in prefix_trie(turns.limit(0), ids.limit(1)).collect()] == [(-20, 0, None, 1, 0, 1)]
