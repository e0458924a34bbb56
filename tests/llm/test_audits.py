"""License scans, source divergences and hard negatives against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import divergence, hard_negatives, licenses
from farebox.llm.license_templates import TEMPLATES


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_phrases_equal_a_plain_search(spark):
    pick = random.Random(1)
    parts = ["gnu", "General", "PUBLIC", "license", "apache", "MIT", "cc", "by", "x", "é", "-", ".", "\n", "mit license mit license"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(300)] + [None, "", "CC-BY", "cc " * 50_000 + "by"]

    def plain(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in hits]
        return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))

    table = spark.createDataFrame([(t, "row") for t in texts], "text string, found string")
    rows = table.select("text", licenses.scan(table["text"]).alias("f")).select("text", "f.*").collect()
    assert all(tuple(r)[1:6] == plain(r["text"]) for r in rows)
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"]) for r in rows)


@pytest.mark.parametrize("label", TEMPLATES)
def test_templates_need_their_mandatory_words(label):
    template, markup = licenses.Template(TEMPLATES[label]), TEMPLATES[label]
    named = re.sub(r"<\w+:\d+>", "Acme Widgets", markup)
    full, least = (licenses.words_of(t) for t in (re.sub(r"[\[\]]", "", named), re.sub(r"\[[^\]]*\]", "", named)))
    for words in (full, least):
        assert list(template.matches([b"so", *words, b"end"])) == [(1, len(words) + 1)]
    mandatory = [i for i, word in enumerate(least) if word not in (b"acme", b"widgets")]
    names = "<" in markup
    for i in random.Random(2).sample(mandatory, min(8, len(mandatory))):
        assert not list(template.matches(least[:i] + least[i + 1:])) or names  # a name may take the place of a neighbour
        assert not list(template.matches(least[:i] + [b"other"] + least[i + 1:]))


def test_replaceable_regions_are_bounded():
    template = licenses.Template("made by <who:3> [and friends] today")
    ends = lambda text: list(template.matches(licenses.words_of(text)))
    assert ends("Made by Ann today") == [(0, 4)] and ends("made by a b c and friends today!") == [(0, 8)]
    assert ends("made by today") == [] and ends("made by a b c d today") == [] and ends("made by ann and today") == [(0, 5)]
    with pytest.raises(ValueError):
        licenses.Template("<who:3> made this")


def _documents():
    pick = random.Random(3)
    rows = [(" ".join(pick.choices(["Tea", "milk", "açaí", "x1y", "to-day", "sun"], [5, 3, 1, 1, 1, 1 + n % 5], k=n % 40)), lang, source)
            for n in range(600) for lang, source in [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "ü", None]))]]
    return rows + rows[:50] + [(None, "en", "empty"), ("", "xx", "only"), ("tea " * 100_000, "en", "long"), (None, None, None)]


def _plain_divergences(rows, least, top):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = [_lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))

    def shares(found, kept):
        total = sum(found[t] for t in kept) + 5 * len(kept)
        return {t: 1 + 10**9 * (found[t] + 5) // total for t in kept}

    for (lang, source), found in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        group = {s: shares(c, kept) for (other, s), c in counts.items() if other == lang}
        whole, p = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), kept), group[source]
        pairs = [(sum(abs(p[t] - q[t]) for t in kept), s) for s, q in group.items() if s != source]
        terms = [(p[t] - whole[t], t) for t in kept if found[t] and p[t] > whole[t]]
        for part, values in (("pair", pairs), ("term", terms)):
            ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:top if part == "term" else None]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergences_equal_brute_force(spark):
    rows = _documents()
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(7)
    for least, top in ((30, 3), (10**6, 50)):
        found = sorted(map(tuple, divergence.source_divergences(table, least, top).collect()))
        assert found == _plain_divergences(rows, least, top) and found
    assert divergence.source_divergences(table.limit(0)).count() == 0


def test_stripes_handed_on_early_merge_to_the_same():
    import pyarrow as pa
    rows = [(lang or "", source or "", (text or "").encode()) for text, lang, source in _documents()[:300]]
    batches = [pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows[at:at + 20]))), ["lang", "source", "text"]) for at in range(0, 300, 20)]

    def merged(memory):
        found = pa.Table.from_batches(divergence._folded(iter(batches), memory)).sort_by([("lang", "ascending"), ("term", "ascending")])
        stripes = [r for b in divergence._merged(iter(found.to_batches(max_chunksize=7)), 1) for r in b.to_pylist()]
        return found.num_rows, {(r["lang"], r["term"]): (r["docs"], dict(zip(r["sources"], r["counts"]))) for r in stripes}

    (few, whole), (many, pieces) = merged(1 << 30), merged(2000)
    assert whole == pieces and many > few == len(whole)


def test_probabilities_are_exact_for_large_counts():
    pick = random.Random(4)
    totals = [pick.randrange(1, 9 * 10**15) for _ in range(200)]
    counts = [pick.randrange(1, n + 1) for n in totals]
    found = divergence.probabilities(np.array(counts), np.array(totals)).tolist()
    assert found == [1 + 10**9 * c // n for c, n in zip(counts, totals)]


def _plain_negatives(rows):
    usable = [(i, label, [int(np.floor(np.float64(x) * 256)) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for own, label, vector in {r[0]: r for r in sorted(usable, reverse=True) if r[0] % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != own][:5]:
            hits = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 10_000])
def test_hard_negatives_equal_brute_force(spark, block):
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(3)), draw.normal(0.1, 0.2, 6).round(1).tolist()) for i in range(300)]  # rounded, so that scores tie
    rows += rows[20:25] + [(None, 1, [0.1] * 6), (310, None, [0.1] * 6), (320, 1, None), (330, 1, [0.1, None] * 3), (340, 1, [float("nan")] * 6),
                           (350, 1, [0.3, 0.2]), (360, 9, [0.5] * 6), (370, 1, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, rank int")
    wanted = _plain_negatives([(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows])
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=block, anchor_block=block)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_bound_scores_and_prune():
    draw = np.random.default_rng(6)
    vectors = np.concatenate([draw.integers(-9, 9, (200, 4)) + shift for shift in (0, 500, -500)]).astype(float)
    tree = hard_negatives.BoxTree(vectors, np.arange(600), np.zeros(600, int), leaf=16, fan=4)
    anchor = np.array([1.0, 2, 1, 3])
    least, most = (b[0] for b in tree.bounds(anchor[None]))
    for node, (inside, _, _) in enumerate(tree.leaves):
        assert least[node] <= (inside @ anchor).min() and (inside @ anchor).max() <= most[node]
    seen = []
    best, = tree.search(anchor, least, most, [(-np.inf, np.inf)], 5, lambda ids, labels: seen.append(len(ids)) or labels == 0)
    scores = vectors @ anchor
    assert best == sorted((-int(s), i) for i, s in enumerate(scores))[:5] and sum(seen) < 300
