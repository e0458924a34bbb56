"""The corpus operators against brute force and exact round trips, on small made-up tables.

All texts, credentials and personal data here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import (automata, hilbert, language, packing, passages, personal, quality, secrets,
                         sentence_pieces, simhash, suffixes, syncmers)
from farebox.llm.queries import tokenizer_file
from farebox.llm.word_bpe import WordBpe

SCHEMA = "doc_id long, text string, row string, _id long, count int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, an empty text, repeated rows, one long text, and clashing column names."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7)))
    texts = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(40)]
    shared = " ".join(word() for _ in range(60))
    texts += [f"{t} {shared}" for t in texts[:6]] + [texts[0], None, "", "   \n\t", "é ü\nß", " ".join(word() for _ in range(9000))]
    rows = [(i, t, "x", 1, i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1, 3), (None, texts[4], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe():
    return tokenizer_file("word_bpe_49k.json").decode()


def test_ids_equal_the_tokenizers_for_any_characters(bpe):
    full, own, pick = Tokenizer.from_str(bpe), WordBpe(bpe), random.Random(6)
    usual = "aabctheTHE  \n\t.,!?-_=<>|@09ÉßæőſÿŽ%&(\"[]\\^`~{}:;/\r\x0b\x0c"
    for letters in (usual, usual + "'sdİ×÷µ²½Σςя漢\u0301\x1c\x00\x85\xa0ªŉ"):
        for _ in range(4000):
            text = "".join(pick.choices(letters, k=pick.randrange(25)))
            assert np.frombuffer(own.encode(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids, text


def test_text_counts():
    text = "one two three four five\n\nsix | A\none two three four five\n"
    counted = dict(zip(quality.COUNTS, quality.count_text(text)))
    assert (counted["n_words"], counted["n_symbols"], counted["n_dup_lines"], counted["n_repeat_words"]) == (13, 1, 1, 10)
    assert counted["word_chars"] == sum(map(len, text.split()))
    assert quality.count_text(None) == (0,) * len(quality.COUNTS)
    assert quality.count_text("a a a a a a a")[4] == 7


def test_rules_find_the_threshold_that_made_the_labels():
    values = np.random.default_rng(0).random((2, 900))
    bad = (values[0] > 0.7) & (values[1] < 0.5)
    rules = quality.learn_rules({"a": values[0], "b": values[1]}, bad)
    covered = np.logical_or.reduce([quality._covers(r, {"a": values[0], "b": values[1]}, 900) for r in rules])
    assert (covered == bad).mean() > 0.97


def test_automaton_generalises_a_format():
    pick = random.Random(1)
    keys = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(200)]
    model = automata.infer(keys[:150])
    assert min(map(model.likelihood, keys[150:])) > -2 and model.likelihood("zz-not/a/key") == float("-inf")


def test_secret_patterns_and_learned_format(spark):
    pick, key = random.Random(8), "4f9a03bc77de1205ab34" * 2
    made = ["".join(pick.choice("ABCXYZabcxyz0123456789") for _ in range(28)) for _ in range(60)]
    model = secrets.fit_format(spark.createDataFrame([(f"token={m}",) for m in made[:59]], "text string"))
    docs = spark.createDataFrame([(1, f'é token = "{key}" x'), (2, "API-KEY: short"), (3, f"see {made[59]} there"),
                                  (4, "secret=abcdefgh passwd=1234567"), (5, "AKIAABCDEFGHIJKL AKIA12"), (6, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in docs.select("doc_id", secrets.scan(F.col("text"), model).alias("s")).select("doc_id", "s.*").collect()}
    assert found == {1: "assign:2:51,hex:11:51", 2: "", 3: "format:4:32", 4: "assign:0:15", 5: "access:0:16", 6: ""}
    clean = {r[0]: r[1] for r in docs.select("doc_id", secrets.redacted(F.col("text"), model)).collect()}
    assert clean[1] == 'é [secret]" x' and clean[2] == "API-KEY: short" and clean[6] is None


@pytest.mark.parametrize("form", ["xxxxxxxxxxxx", "xxxxxxxx.xxxxxxxx", "xxxxxxxxxxxxxxxxxxxxxxxxxxxx"])
def test_keys_of_a_learned_format_are_found_behind_any_name(spark, form):
    pick = random.Random(9)
    made = ["".join(pick.choice("ABCXYZabcxyz0123456789") if c == "x" else c for c in form) for _ in range(300)]  # made-up keys
    model = secrets.fit_format(spark.createDataFrame([(f"token={m}",) for m in made[:290]], "text string"))
    key = max(made[290:], key=model.automaton.likelihood)
    for text in ("other_name={}", "see {}.", "my-private_key={} x", "a/{}/b", "{}"):
        start = text.index("{")
        assert model.spans(text.format(key), []) == [(start, 3, start + len(key))], text
    assert model.spans("an-ordinary_name=with-words-only and 2024-01-01 " + "-" * 5000 + "1a", []) == []


@pytest.mark.parametrize("letters", ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
def test_keys_of_letters_or_digits_alone_are_told_from_words(spark, letters):
    pick = random.Random(15)
    made = ["".join(pick.choices(letters, k=16)) for _ in range(310)]  # made-up keys
    words = ("international responsibility organisations notwithstanding industrialisation characterisation misunderstanding "
             "transformations straightforward advantageously 20240131 1234567890 20231224 5550100").split()
    words = " ".join(form for w in words for form in (w, w.capitalize(), w.upper()))
    rows = [(f"token={m} {words}",) for m in made[:300]]
    model = secrets.fit_format(spark.createDataFrame(rows, "text string"))
    found = [model.spans(f"see {key} or other_name={key}.", []) for key in made[300:]]
    assert sum(f == [(4, 3, 20), (35, 3, 51)] for f in found) >= 8 and model.spans(words + " constitutionally Representatives", []) == []


def test_likely_parts_equal_exhaustive_search():
    pick = random.Random(12)
    model = automata.infer(["".join(pick.choices("ab1-", k=pick.randint(3, 9))) for _ in range(200)])
    for _ in range(300):
        text, threshold = "".join(pick.choices("ab1-=", (4, 4, 4, 3, 1), k=25)), pick.uniform(-1.8, -1.2)
        cuts = sorted({0, len(text), *(at for i, c in enumerate(text) if c in "-=" for at in (i, i + 1))})
        want, free = [], 0
        for a in cuts:
            likely = [b for b in cuts if b - a >= 3 and model.likelihood(text[a:b]) >= threshold] if a >= free else []
            if likely:
                want.append((a, free := likely[-1]))
        assert model.likely_parts(text, cuts, threshold, lambda a, b: b - a >= 3) == want


def test_personal_patterns():
    text = "a.b@c.example.com, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999"
    assert [(personal.KINDS[k], text[a:b]) for k, a, b in personal.base_spans(text)] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert personal.base_spans("x 4111 1111 1111 1111.") == [(2, 2, 21)]


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    rows = [(i, f"please mail user{i}@mail.example.com today") for i in range(5)]
    rows = [(i, t.replace("please mail", "my contact")) for i, t in rows] + [(9, "my contact AB-99-1234-X now"), (10, "room number 12345 here"), (11, None)]
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9] == "context:11:23" and found[10] == found[11] == "" and found[0].startswith("email:11:")


def test_identifiers_found_by_context_induce_new_patterns(spark):
    """Made up: case numbers stand behind known contacts' words, then lead to words that no address follows."""
    rows = [f"my contact u{i}@mail.example.com" for i in range(9)]
    rows += [f"my contact CASE-{i}0417" for i in range(4)] + [f"regarding file CASE-{i}0417 today" for i in range(4)]
    rows += ["regarding file CASE-90555 today", "another thing CASE-90666 today"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal(docs).collect()}
    assert found[17] == "context:15:25" and found[13] == "context:15:25" and found[18] == ""


def test_patterns_are_scored_by_all_that_follows_them(spark):
    many = " ".join(f"my contact u{{0}}x{k}@mail.example.com" for k in range(4))  # made-up lists of addresses
    rows = [(i, many.format(i)) for i in range(3)] + [(3, "my contact AB-99-1234-X now")]
    rows += [(10 + i, f"sent from u{i}@mail.example.com") for i in range(4)] + [(20, "sent from 12345 places")]
    rows += [(30 + i, "it was Sent from home") for i in range(9)]
    found = {r["doc_id"]: r["spans"] for r in personal.find_personal(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3] == "context:11:23" and found[20] == "" and len(found) == len(rows)


def test_near_groups_equal_brute_force(spark, odd):
    got = simhash.near_groups(odd).select("doc_id", "print", "component_id").collect()
    prints = np.unique([r["print"] for r in got]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    label = np.arange(len(prints))
    for _ in prints:
        label = np.array([label[row].min() for row in near])
    of = dict(zip(prints.view(np.int64).tolist(), label.tolist()))
    least = {}
    for r in got:
        if r["doc_id"] is not None:
            least[of[r["print"]]] = min(least.get(of[r["print"]], r["doc_id"]), r["doc_id"])
    assert len(got) == odd.count() and all(r["component_id"] == least.get(of[r["print"]]) for r in got)
    assert simhash.one_of_each_group(odd).count() == len(set(of.values()))
    assert simhash.one_of_each_group(odd).columns == odd.columns


def test_links_join_chains_and_large_groups(spark):
    prints = [0b111 << i for i in range(50)] + [1 << 63 - i for i in range(0, 10, 3)]
    links = simhash.near_links(spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long"), 2)
    from farebox.llm.components import connected_components
    groups = Counter(r["component"] for r in connected_components(links).collect())
    assert sum(groups.values()) >= 50 and max(groups.values()) >= 50


def test_packing_is_gapless_and_keeps_every_id(spark, odd, bpe):
    tokenizer, rows = Tokenizer.from_str(bpe), packing.pack(odd, bpe, 64).collect()
    size = Counter()
    for r in odd.collect():
        size[r["doc_id"]] += len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    got, bins = Counter(), {}
    for r in rows:
        got[r["doc_id"]] += r["length"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert got == size
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= -(-sum(size.values()) // 64) + 1


def test_packed_ids_restore_every_document(spark, odd, bpe):
    tokenizer, whole = Tokenizer.from_str(bpe), {}
    packed = packing.pack(odd, bpe, 64)
    rows = packed.collect()
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(r["ids"]) == r["length"] and r["digest"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        whole.setdefault(r["doc_id"], []).extend(r["ids"])
    texts = {r["doc_id"]: r["text"] for r in odd.collect() if r["doc_id"] not in (None, 3)}  # these two ids are repeated
    assert all(whole[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items())


def test_fullest_equals_exhaustive_search():
    pick = random.Random(5)
    for _ in range(50):
        counts = {n: pick.randint(1, 3) for n in pick.sample(range(3, 40), 5)}
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, 60)
        assert sum(chosen) == max(s for s in sums if s <= 60) and all(chosen.count(n) <= counts[n] for n in chosen)


def test_pieces_equal_the_sentencepiece_library():
    data = tokenizer_file("piece_bpe_32k.model")
    codec, truth = sentence_pieces.PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    pick = random.Random(2)
    texts = ["".join(pick.choice("ab cde  \n\t.,é漢🙂<>s/|0'the ing") for _ in range(pick.randint(0, 60))) for _ in range(500)]
    texts += ["", " ", "<s>", "a\0b", "word " * 500]
    ids = list(codec.encode(texts))
    assert [i.tolist() for i in ids] == truth.encode(texts) and [codec.decode(i) for i in ids] == texts


def _message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """A protocol buffer message of (number, value) fields."""
    def varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    def encoded(number, value):
        if isinstance(value, int):
            return varint(number * 8) + varint(value)
        if isinstance(value, float):
            return varint(number * 8 + 5) + struct.pack("<f", value)
        return varint(number * 8 + 2) + varint(len(value)) + value

    return b"".join(encoded(*field) for field in fields)


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("kind", [1, 2])
def test_pieces_of_other_models_equal_the_library(kind, fallback):
    """Unigram and BPE models with a symbol of their own, made from the pieces of the supplied one."""
    supplied = sentence_pieces.PieceModel.parse(tokenizer_file("piece_bpe_32k.model")).pieces
    pieces = [(p, -math.log(i + 1.5) if kind == 1 and t == 1 else s, t) for i, (p, s, t) in enumerate(supplied)
              if fallback or t != 6 and not set(p) & set("é日")] + [("<sep>", 0.0, 4)]
    data = _message(*((1, _message((1, p.encode()), (2, float(s)), (3, t))) for p, s, t in pieces),
                    (2, _message((3, kind), (35, int(fallback)))), (3, _message((3, 1), (4, 1), (5, 1))))
    codec, truth = sentence_pieces.PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    pick = random.Random(3)
    texts = ["".join(pick.choices("abcdeinorst é☃日.\0", k=40)) for _ in range(400)]
    texts += ["", "\0", "<s> a<sep><sep> <0x41> <unk>", "the cat, the hat. " * 50]
    different = [(ids.tolist(), expected) for ids, expected in zip(codec.encode(texts), truth.encode(texts)) if ids.tolist() != expected]
    assert len(different) <= (8 if kind == 1 else 0)
    for ids, expected in different:  # as likely
        assert math.isclose(sum(map(truth.get_score, ids)), sum(map(truth.get_score, expected)), rel_tol=1e-5)


def test_shards_are_even_and_the_curve_is_continuous(odd):
    size = 1 << hilbert.BITS
    cells = sorted(((hilbert.curve_index((x, y, z)), (x, y, z)) for x in range(size) for y in range(size) for z in range(size)))
    assert [i for i, _ in cells] == list(range(size ** 3))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(cells, cells[1:]))
    rows = hilbert.shard_by_curve(odd, [F.length("text"), F.col("_id")], 5, ["doc_id"]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == odd.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_suffix_sorting_equals_counting():
    pick = np.random.default_rng(0)
    for length in (14, 33, 200):
        data = pick.integers(97, 99, 3000).astype(np.uint8)
        data[1500:1500 + 2 * length] = data[100:100 + 2 * length]
        starts, raw = np.arange(3000 - length + 1), data.tobytes()
        seen = Counter(raw[i:i + length] for i in starts)
        assert (suffixes.repeated(data, starts, length) == [seen[raw[i:i + length]] > 1 for i in starts]).all()


def test_only_suffixes_that_agree_so_far_are_read_to_the_end(monkeypatch):
    read, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: read.append(len(keys[0])) or sort(keys))
    data = np.random.default_rng(0).integers(97, 99, 3000).astype(np.uint8)  # short runs repeat, long ones don't
    assert not suffixes.repeated(data, np.arange(2801), 200).any() and sum(read) == 0


@pytest.mark.parametrize("crowded", [1, passages.CROWDED])
def test_passages_equal_brute_force(odd, crowded):
    texts = [(r["text"] or "").encode() for r in odd.collect()]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest(), sum(gone)] += 1
    cut = passages.without_repeats(odd, crowded=crowded).select(F.sha2("cut.kept", 256), "cut.n_removed")
    assert Counter(map(tuple, cut.collect())) == want and len(want) > 1


def test_anchors_equal_a_plain_version(odd):
    def plain(hashes):
        if len(hashes) < 4:
            return [0] if hashes else []
        runs = [hashes[i:i + 4] for i in range(len(hashes) - 3)]
        return [i for i, run in enumerate(runs) if min(run) in (run[0], run[3])]

    parts = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^ \t-\r]{1,12})"), F.lit(1))
    rows = odd.select(F.transform(parts, lambda w: F.xxhash64(w)).alias("h"), syncmers.anchors(F.col("text")).alias("a")).collect()
    assert all([a["at"] for a in r["a"]] == plain(r["h"]) for r in rows) and any(len(r["a"]) > 4000 for r in rows)


def test_long_texts_that_share_a_passage_are_alike(spark):
    pick = random.Random(8)
    words = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(7)) for _ in range(n))
    shared = words(300)
    texts = [(f"{words(4000)} {shared} {words(3000)}", f"{words(1000)} {shared} {words(5000)}"), (words(5000), words(5000)), (shared, shared), ("", None)]
    one, other = F.col("one"), F.col("other")
    found = spark.createDataFrame(texts, "one string, other string").select(
        syncmers.likeness(syncmers.fingerprint(one), syncmers.fingerprint(other)).alias("alike"),
        syncmers.shared_places(syncmers.anchors(one), syncmers.anchors(other)).alias("places")).collect()
    assert 0 < found[0]["alike"] < 0.2 and [r["alike"] for r in found[1:]] == [0, 1, 1]
    # The passage begins at word 4000 of the one and at word 1000 of the other.
    assert len(found[0]["places"]) > 100 and {at - other for at, other in found[0]["places"]} == {3000} and not found[1]["places"]


def test_links_do_not_depend_on_the_order_of_rows(spark):
    """Groups of three in a row: each link counts, whichever of them a task happens to find first."""
    pick = random.Random(9)
    signed = lambda n: n - (n >> 63 << 64)
    prints = [signed(base ^ change) for base in (pick.getrandbits(64) for _ in range(1000)) for change in (0, 3, 15)]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    shuffled = lambda seed: {tuple(r) for r in simhash.near_links(table.orderBy(F.xxhash64("print", F.lit(seed))), 2).collect()}
    assert shuffled(1) == shuffled(2)


def test_fingerprints_equal_a_plain_version(odd):
    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = odd.select("text", simhash.fingerprint(F.col("text")).alias("f")).collect()
    assert all(r["f"] % (1 << 64) == plain(r["text"]) for r in rows)


def test_network_tells_languages_apart_and_equals_its_fast_form(spark):
    pick = random.Random(6)
    say = lambda words: " ".join(pick.choice(words) for _ in range(60))
    rows = [(i, say(["the", "and", "of", "with"]), "en") if i % 2 else (i, say(["der", "und", "ist", "nicht"]), "de") for i in range(200)]
    network = language.fit_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [lang for lang, _ in network.predict(["und der nicht ist", "with the and of", None, "12 !"])] == ["de", "en", "und", "und"]
    some = language.windows(rows[0][1].encode() * 5)
    assert np.allclose(network.pooled(some)[0], network._fast(some), atol=1e-4)


def test_copies_and_rare_languages_leave_no_language_out(spark):
    pick = random.Random(7)
    say = lambda words: " ".join(pick.choice(words) for _ in range(60))
    texts = [(say(["the", "and", "of", "with"]), "en") for _ in range(300)] + [(say(["der", "und", "ist", "nicht"]), "de") for _ in range(3)]
    network = language.fit_network(spark.createDataFrame(texts + texts[:1] * 300, "text string, lang string"), rows=5)
    assert network.languages == ["de", "en"] and network.predict(["und der nicht ist"])[0][0] == "de"


def test_empty_tables_give_empty_results(empty, bpe):
    for found in (packing.pack(empty, bpe), personal.find_personal(empty), simhash.near_groups(empty),
                  hilbert.shard_by_curve(empty, [F.col("_id")], 4, ["doc_id"]), passages.without_repeats(empty)):
        assert found.count() == 0
    assert secrets.fit_format(empty) is None and language.fit_network(empty.withColumn("lang", F.lit("en"))).predict(["a"]) == [("und", 0.0)]
