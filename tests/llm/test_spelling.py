"""Spelling variants against comparisons of all words. All texts are made up for the tests."""

import collections
import random
import re
import zlib

from lodestar.llm import spelling


def apart(a, b):
    """Whether exactly one inserted, deleted or replaced code point separates two words."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts):
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def vocabulary(rng, n):
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(n // 5)]
    words = set(stems)
    while len(words) < n:
        word, i = rng.choice(stems), rng.randrange(6)
        words.add(word[:i] + rng.choice(["", "a", "bz", word[i] * 2]) + word[i + 1:])
    return {w: 5 ** rng.randint(1, 7) for w in words if len(w) >= 6}


def variants(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(map(tuple, spelling.spelling_variants(rows).collect()))


def test_variants_match_comparisons_of_all_words(spark):
    counts = vocabulary(random.Random(1), 600)
    want = expected(counts)
    assert sum(w[2] != w[1] is not None for w in want) > 5  # some chains have several steps
    assert variants(spark, counts) == want


def test_large_files_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 8)
    counts = vocabulary(random.Random(2), 250)
    assert variants(spark, counts) == expected(counts)


def test_words_of_documents(spark):
    texts = [None, "", "12 34 !", "Straße STRASSE strasse Übermut übermut", "naïve×naïve résumé " * 40, "Apfelbaum apfelbaum-apfelbaum " * 3000]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] + [(None, "without", 3)], "doc_id long, text string, n long")
    want = collections.Counter()
    for i, text in [*enumerate(texts), ("", "without")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 3 == 0 else run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 2}
    assert {r.word: r.n for r in spelling.count_words(docs, min_count=2, damage=3).collect()} == want
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
