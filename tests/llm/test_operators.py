"""Each operator against a brute-force version, a round trip or held-out accuracy."""

import base64
import gzip
import random
import re
import time
import tracemalloc
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import arrays, chat_format, decontamination, fingerprints, jaccard_join, language_id, mixing
from starmart.llm import personal_data, secrets, sharding, toxicity
from starmart.llm.spans import joined


def words(rng, count, letters="abcdefghijklmnoprstuvw"):
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def table(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} {'int' if k == 'toxic' else 'string'}" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, very long, repeated and equal texts, and columns with clashing names."""
    rng = random.Random(1)
    long = " ".join(words(rng, 30_000))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, "  \n", "en", "a"), (4, long, "en", "a"), (5, long, "en", "b"),
        (6, "one", "en", "b"), (6, "one", "en", "b"), (7, "😀 ñandú 123", "es", None), (None, "no id here", "en", "a"),
    ]
    extra = ("node string, score string, spans string, shard string, leaks string, block string, _run string, "
             "component string, personal string, text_key string")
    full = [(i, t, lang, src, len(t or ""), *["x"] * 10) for i, t, lang, src in rows]
    return spark.createDataFrame(full, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")


def test_word_hashes_depend_on_words_alone():
    texts = pa.array(["The cat  sat", None, "", "a THE\tcat", "cat"])
    hashes, bounds = arrays.word_hashes(texts)
    assert bounds.tolist() == [0, 3, 3, 3, 6, 7]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[5] == hashes[6]
    assert len(set(hashes.tolist())) == 4


def test_shingles_of_many_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(arrays, "_POWERS", {})
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(words(random.Random(1), 200))] * 3000)], ["text"])
    tracemalloc.start()
    try:
        for part in arrays.slices([batch]):
            for _ in jaccard_join.shingle_sets(part.column("text"), 5):
                pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6, peak


def test_arrays_are_added_up_with_one_python_worker_a_task(spark, monkeypatch):
    rows = spark.range(0, 100, 1, 7)
    # Rows handed on to an RDD function would need a second worker in each task.
    monkeypatch.setattr(type(rows), "rdd", property(lambda _: pytest.fail("uses an RDD")))
    for like in (np.zeros((3, 701), np.int64), np.zeros(5000, np.uint8), np.zeros((2, 2))):

        def count(batches, like=like):
            return sum((np.full_like(like, batch.num_rows) for batch in batches), like)

        total = arrays.sum_over_tasks(rows, count, like)
        assert total.shape == like.shape and total.dtype == like.dtype and (total == 100).all()
        assert not arrays.sum_over_tasks(rows.where("id < 0"), count, like).any()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similarity_classes_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", "one", "One", "one two", " ".join(["a"] * 50)]
    for _ in range(12):  # groups of copies, some a few words apart
        base = words(rng, rng.randint(20, 120))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randint(0, 5))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = jaccard_join.jaccard_classes(table(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)
    }


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for n, m, common in [(1, 1, 1), (1, 1, 0), (64, 65, 60), (900, 1100, 890), (2000, 2100, 0), (3, 5000, 3)]:
        every = rng.integers(0, 1 << 63, n + m - common, dtype=np.uint64)
        x, y = jaccard_join.sketch(every[:n]), jaccard_join.sketch(every[n - common :])
        assert jaccard_join.least_difference(x, y) == jaccard_join.least_difference(y, x) <= n + m - 2 * common
    assert jaccard_join.least_difference(x, x) == 0


def test_texts_that_share_a_phrase_only_are_not_read_again(spark, monkeypatch):
    rng = random.Random(31)
    phrases = [" ".join(words(rng, 5)) for _ in range(10)]
    texts = [" ".join(words(rng, 100)) + " " + phrases[i % 10] for i in range(60)]
    texts += texts[:1] + [texts[1] + " more"]
    read, whole_sets = [], jaccard_join._whole_sets

    def watched(docs, nodes, size):
        read.append(nodes.count())
        return whole_sets(docs, nodes, size)

    monkeypatch.setattr(jaccard_join, "_whole_sets", watched)
    found = jaccard_join.jaccard_classes(table(spark, texts), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(60)}, 60: 0, 61: 1}
    assert sum(read) == 2


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rng = random.Random(3)
    # Two made-up languages with letters of their own.
    texts = [" ".join(words(rng, 40, "abcdefgh" if i % 2 else "ghijklmn")) for i in range(200)]
    known = table(spark, texts, lang=["x" if i % 2 else "y" for i in range(200)])
    model = language_id.fit_languages(known.where("doc_id < 150"))
    found = language_id.identify_languages(known, model).where("doc_id >= 150").collect()
    assert all(r.lang_pred == r.lang and r.accepted and 0 <= r.score <= 1 for r in found)
    odd = language_id.identify_languages(table(spark, [None, "12 34!", "Жщъ юяэ Жщъ"]), model).collect()
    assert [r.lang_pred for r in odd[:2]] == ["und", "und"]
    assert not any(r.accepted for r in odd)


def test_a_language_of_copies_is_learned(spark):
    rng = random.Random(23)
    texts = [" ".join(words(rng, 20)) for _ in range(5)]
    model = language_id.fit_languages(table(spark, texts * 2000, lang=["x"] * 10_000), sample=5)
    assert model.languages == ["x"] * 4


def test_an_unknown_language_is_rejected(spark):
    rng = random.Random(29)
    # Three made-up languages with one alphabet, each with words of its own; texts of 5 to 200 words.
    known = {lang: words(rng, 300) for lang in "xyz"}
    langs = [rng.choice("xyz") for _ in range(900)]
    docs = table(spark, [" ".join(rng.choices(known[k], k=rng.randint(5, 200))) for k in langs], lang=langs)
    model = language_id.fit_languages(docs.where("lang != 'z' AND doc_id < 600"))
    found = language_id.identify_languages(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([r.accepted and r.lang_pred == r.lang for r in found if r.lang != "z"]) >= 0.98
    assert np.mean([r.accepted for r in found if r.lang == "z"]) <= 0.1


def test_secrets_in_nested_layers(spark):
    # Invented credentials.
    secret = "password=Abcdefgh12345"
    zipped = base64.b64encode(gzip.compress(secret.encode())).decode()
    nested = base64.b64encode(quote("x " + secret.replace("=", "%3D"), safe=" ").encode()).decode()
    loop = "%2525"
    texts = [secret, quote(secret, safe=""), "see " + zipped, "see " + nested, loop, "pass\\u0077ord=Abcdefgh12345", None]
    found = [r.secrets for r in secrets.find_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert [[(s.kind, s.start, s.end) for s in row] for row in found] == [
        [("assign", 0, 22)], [("assign", 0, 24)], [("assign", 4, 4 + len(zipped))], [("assign", 4, 4 + len(nested))],
        [], [("assign", 0, 27)], [],
    ]


def test_secrets_in_wrapped_joined_and_unprintable_layers():
    # Invented credentials.
    secret = "password=Abcdefgh12345"

    def found(text):
        return [(kind, text[a:b]) for kind, a, b in secrets.scan_layers(text)]

    for odd in "\xa0\u200b\f\x1b":
        run = base64.b64encode(f"a{odd}b {secret}".encode()).decode()
        assert found(f"see {run} there") == [("assign", run)]
    run = base64.b64encode(secret.encode()).decode()
    assert found(f"in /srv/ab/{run}") == [("assign", run)]
    assert found(f"{run}\nRegards\nthe end") == [("assign", run)]
    noise = "".join(random.Random(17).choices("ghijklmnop ", k=300))
    lines = base64.encodebytes(gzip.compress((noise + secret).encode())).decode().strip()
    assert len(lines.split("\n")) > 2 and found(f"mail:\n\n{lines}\n\nbye") == [("assign", lines)]
    lines = base64.encodebytes(("x" * 45 + " " + secret + " " + noise).encode()).decode().strip()
    assert found(lines) == [("assign", "\n".join(lines.split("\n")[:2]))]


def test_long_attachments_are_scanned_in_seconds():
    data = random.Random(31).randbytes(10_000_000)
    # An invented credential after the attachment's random bytes.
    data += b" password=Abcdefgh12345"
    for run in (base64.b64encode(data).decode(), base64.encodebytes(data).decode()):
        start = time.process_time()
        assert [kind for kind, _, _ in secrets.scan_layers("see " + run)] == ["assign"]
        assert time.process_time() - start < 30


def test_large_layers_are_scanned_in_parts(monkeypatch):
    monkeypatch.setattr(secrets, "LAYER", 1 << 16)
    monkeypatch.setattr(secrets, "OVERLAP", 1 << 8)
    rng = random.Random(37)
    # Invented credentials, one of them across the border of two parts.
    for before in (0, (1 << 16) - 10, 1_000_000):
        plain = "".join(rng.choices("ghijklmnop ", k=before)) + " password=Abcdefgh12345 "
        run = base64.b64encode(gzip.compress(plain.encode() + b"no secret " * 9000)).decode()
        found = secrets.scan_layers(f"see {run}")
        assert found and {(kind, start) for kind, start, _ in found} == {("assign", 4)}


def test_layers_that_reproduce_themselves_end(monkeypatch):
    monkeypatch.setattr(secrets, "_unpack", lambda data, start: iter([(data, len(data))]))
    assert secrets.scan_layers(base64.b64encode(gzip.compress(b"any text")).decode()) == []
    assert secrets.scan_layers("%" + "25" * 50_000 + "zz") != []  # the digits themselves are hexadecimal


def test_rarely_pointing_words_stay_at_any_size(spark):
    # An invented address, in one of the 99 texts that hold "word" and in the only one that holds "name".
    found = spark.createDataFrame([(b"k", ["a@mail.example"], ["name", "word"])], "_key binary, entities array<string>, terms array<string>")
    counts = spark.createDataFrame([("word", 99.0), ("name", 1.0)], "term string, term_n double")
    for total in (10**3, 10**6, 10**10):
        terms = personal_data._revealing(found, counts, total, 0.8, 0.95, 0.25, 1.0).collect()
        assert [r.term for r in terms] == ["name"]


def test_personal_data_and_revealing_terms(spark):
    # Invented addresses and numbers; 4111 1111 1111 1111 is a public test card.
    texts = [f"ask Zorblatt at z.orb@mail.example, room {i}" for i in range(6)]
    texts += [f"ask anyone at user{i}@mail.example, room" for i in range(30)]
    texts += ["card 4111 1111 1111 1111 or +1 (555) 123-4567 from 10.0.0.255 not 10.0.0.256", None, "Zorblatt alone"]
    found = personal_data.find_personal_data(table(spark, texts))
    rows = personal_data.sanitise(found).orderBy("doc_id").collect()
    assert [s.kind for s in rows[36].personal] == ["card", "phone", "ip"]
    # One of the seven texts with the name lacks the address, so the name is not certain to give it away.
    assert rows[0].sanitised == "ask [NAME] at [EMAIL], room 0"
    assert rows[6].sanitised == "ask anyone at [EMAIL], room"
    assert rows[37].sanitised is None and rows[38].sanitised == "[NAME] alone"


def test_overlapping_spans_take_no_other_text(spark):
    # A made-up card number that also reads as a phone number.
    docs = table(spark, ["card +378282246310005 keep these words"])
    (row,) = personal_data.sanitise(personal_data.find_personal_data(docs)).collect()
    assert row.sanitised.startswith("card [") and row.sanitised.endswith("] keep these words")


def test_terms_reveal_entities_from_afar_and_after_one_text(spark):
    rng = random.Random(13)
    common = words(rng, 30)
    filler = [" ".join(rng.choices(common, k=60)) for _ in range(400)]
    # Invented names and addresses.
    texts = [f"Quibbex {f} q.bex@mail.example" for f in filler[:40]]
    texts += [f"Vornula {filler[40]} v.orn@mail.example", *filler[41:], "Quibbex " + common[0]]
    texts += [filler[50]] * 100  # copies count once
    found = personal_data.find_personal_data(table(spark, texts))
    rows = [r.sanitised for r in personal_data.sanitise(found).orderBy("doc_id").collect()]
    assert rows[0] == f" {filler[0]} [EMAIL]"
    assert rows[40] == f"[NAME] {filler[40]} [EMAIL]"
    assert rows[41:400] == filler[41:] and rows[400] == " " + common[0]


def test_emails_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-é ", k=rng.randint(0, 25)))
        assert list(personal_data._emails(text)) == [("email", *m.span()) for m in pattern.finditer(text)]


def test_shards_follow_weights_and_move_only_to_the_new_one(spark):
    rows = spark.range(40_000).withColumnsRenamed({"id": "doc_id"})
    placed = sharding.shard_documents(rows, [1.0, 1.0, 2.0]).withColumn(
        "grown", sharding.rendezvous("doc_id", [1.0, 1.0, 2.0, 1.0])
    )
    shares = {r.shard: r["count"] / 40_000 for r in placed.groupBy("shard").count().collect()}
    assert shares == pytest.approx({0: 0.25, 1: 0.25, 2: 0.5}, abs=0.02)
    assert {r.grown for r in placed.where("grown != shard").select("grown").distinct().collect()} == {3}
    slots = sharding.with_slots(placed, "shard", ["doc_id"]).groupBy("shard").agg(
        F.min("slot"), F.max("slot"), F.countDistinct("slot"), F.count("slot")
    )
    assert all(r[1] == 0 and r[2] + 1 == r[3] == r[4] for r in slots.collect())


def test_mix_keeps_every_record_and_meets_its_target(spark):
    texts = ["w " * 20] * 900 + ["w " * 20] * 100
    docs = table(spark, texts, source=["big"] * 900 + ["small"] * 100)
    mixed = mixing.mix_sources(docs, repetition=3.0, blocks=10).cache()
    reads = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert reads["big"] == 900 and reads["small"] == pytest.approx(300, abs=12)
    assert mixed.select("doc_id").distinct().count() == 1000
    small = [r["count"] for r in mixed.where("source = 'small'").groupBy("block").count().collect()]
    assert len(small) == 10 and min(small) > 10
    sources = spark.createDataFrame([(900, 1000), (100, 1000)], "tokens long, total long")
    alpha = mixing.mixing_exponent(sources, entropy=0.9)
    p = np.array([0.9, 0.1]) ** alpha
    p /= p.sum()
    assert -(p * np.log2(p)).sum() == pytest.approx(0.9, abs=1e-3)


def test_passages_of_every_document_shape_the_latent_space(spark):
    # Made-up texts of 40 words each, none of which any other text has.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(90)]
    vectors = decontamination.latent_words(table(spark, texts * 60))
    words = arrays.word_hashes(pa.array(texts))[0]
    assert np.abs(vectors[decontamination._columns(words)]).max(axis=1).min() > 1e-3


def test_leaks_are_found_with_changed_words(spark):
    rng = random.Random(7)
    items = [" ".join(words(rng, 40)) + "." for _ in range(12)]
    texts = []
    for k in range(120):
        body = words(rng, 200)
        if k < 36:
            item = items[k % 12].split()
            for _ in range(k // 12 * 3):  # up to six of forty words changed
                item[rng.randrange(40)] = "other"
            body[90:90] = item
        texts.append(" ".join(body))
    benchmark = spark.createDataFrame(list(enumerate([*items, None, "short"])), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, leak.item_id) for r in found for leak in r.leaks} == {(k, k % 12) for k in range(36)}


def test_leaks_match_a_search_of_every_pair(spark):
    rng = random.Random(41)
    vocabulary = words(rng, 4000)
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) + ". " + " ".join(rng.choices(vocabulary, k=4)) for _ in range(60)]
    short = [" ".join(rng.choices(vocabulary, k=k)) for k in (3, 4, 5, 6, 7)]
    texts, kept = [], []
    for k in range(600):
        body = rng.choices(vocabulary, k=rng.randint(0, 400))
        item = (items + short)[k % 65].split()
        share = 1.0 if k % 65 >= 60 or k < 130 else rng.uniform(0.57, 0.7)
        for i in rng.sample(range(len(item) - 4), int(len(item) * (1 - share))) if share < 1 else ():
            item[i] = rng.choice(vocabulary)
        at = rng.randint(0, len(body))
        texts.append(" ".join(body[:at] + item + body[at:]))
        kept.append(share)
    benchmark = spark.createDataFrame(list(enumerate(items + short)), "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    found = {(r.doc_id, leak.item_id) for r in found for leak in r.leaks}
    assert found <= {(k, k % 65) for k in range(600)}
    assert all((k, k % 65) in found for k in range(600) if kept[k] == 1)
    assert np.mean([(k, k % 65) in found for k in range(600) if kept[k] < 1]) >= 0.9


def test_chat_examples_read_back(spark):
    # Made-up chat turns, some of them imitating control strings.
    turns = [
        (1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] \\ <\\"), (1, 2, "assistant", "<|assistant|>"),
        (1, 3, "user", None), (1, 4, "assistant", "b"), (1, 5, "user", "last"), (2, 0, "user", "alone"),
        (3, 0, None, "x"), (3, 0, None, "x"),
    ]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat_format.format_examples(given)
    assert sorted((r.conv_id, r.target_turn or -1) for r in examples.collect()) == [(1, -1), (1, 2), (1, 4), (2, -1), (3, -1)]
    read = {r.conv_id: r for r in chat_format.read_examples(examples).collect()}
    for conv in (1, 2, 3):
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in read[conv].turns] == expected
        assert read[conv].replies == "".join(t for r, t in expected if r == "assistant")


def test_fingerprints_follow_edits(spark):
    rng = random.Random(9)
    base = " ".join(words(rng, 800))
    near = base[:1500] + "some new words " + base[1500:3000] + base[3020:]
    other = " ".join(words(rng, 800))
    rows = table(spark, [base, base, near, other, "", None]).withColumn("fingerprint", fingerprints.fingerprint("text"))
    prints = [r.fingerprint for r in rows.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints)) == 4
    pairs = spark.createDataFrame([(prints[0], p) for p in prints[1:4]], "a string, b string")
    same, edited, unlike = [r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert same == 1 and edited > 0.6 and unlike < 0.15
    classes = {r.fingerprint: r.class_id for r in fingerprints.edit_classes(rows, least=0.6).collect()}
    assert classes[prints[0]] == classes[prints[2]] != classes[prints[3]]


def test_fingerprints_stay_alike_after_an_early_insertion():
    rng = random.Random(19)
    texts = [" ".join(words(rng, 3500)) for _ in range(12)]
    prints = fingerprints.fingerprints_of(pa.array(texts + ["some new " + t for t in texts]))
    same = [bytes.fromhex(a)[i] == bytes.fromhex(b)[i] for a, b in zip(prints[:12], prints[12:]) for i in range(64)]
    assert np.mean(same) > 0.85


def test_alike_fingerprints_meet_without_the_smallest_of_their_band(spark):
    first = "00" * 4 + "11" * 60
    one, two = "00" * 4 + "22" * 60, "00" * 4 + "".join(["22" * 3 + "33"] * 15)
    rows = spark.createDataFrame([(f,) for f in (first, one, two)], "fingerprint string")
    classes = {r.fingerprint: r.class_id for r in fingerprints.edit_classes(rows, least=0.7).collect()}
    assert classes == {first: first, one: one, two: one}


def test_edit_classes_equal_comparing_all_pairs_of_a_band(spark):
    rng = random.Random(31)
    bases = [[rng.randrange(256) for _ in range(64)] for _ in range(3)]
    made = {bytes(rng.randrange(256) if rng.random() < 0.16 else s for s in b).hex() for b in bases for _ in range(40)}
    prints = sorted(made)
    names = {f: f for f in prints}
    for a in prints:
        for b in prints:
            meet = any(a[i:i + 8] == b[i:i + 8] for i in range(0, 128, 8))
            if a < b and meet and sum(a[i:i + 2] == b[i:i + 2] for i in range(0, 128, 2)) >= 0.75 * 64:
                low, high = sorted((names[a], names[b]))
                names = {f: low if n == high else n for f, n in names.items()}
    assert 3 < len(set(names.values())) < len(prints)
    rows = spark.createDataFrame([(f,) for f in prints], "fingerprint string")
    assert {r.fingerprint: r.class_id for r in fingerprints.edit_classes(rows, least=0.75).collect()} == names


def test_toxicity_learns_stems_it_was_not_given(spark):
    rng = random.Random(11)
    labels = [int(i % 5 == 0) for i in range(600)]
    # "grumf..." stands for an insult with changing endings.
    texts = [" ".join(words(rng, 60) + (["grumf" + rng.choice("aeiou") + rng.choice("xyz")] * 2 if t else [])) for t in labels]
    docs = table(spark, texts, toxic=labels)
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    found = toxicity.score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    empty = toxicity.fit_toxicity(docs.limit(0))
    assert toxicity.score_toxicity(table(spark, [None]), empty).first().score < 0.01


def test_odd_rows_pass_every_operator(spark, odd_docs):
    n = odd_docs.count()
    benchmark = spark.createDataFrame([(1, "ten words that no text of this table holds at all")], "item_id long, text string")
    model = language_id.fit_languages(odd_docs)
    whole = [
        language_id.identify_languages(odd_docs, model), jaccard_join.jaccard_classes(odd_docs),
        secrets.find_secrets(odd_docs), personal_data.find_personal_data(odd_docs),
        sharding.shard_documents(odd_docs, [1.0, 1.0]), decontamination.find_leaks(odd_docs, benchmark),
        toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs.selectExpr("*", "int(null) toxic"))),
    ]
    assert [df.count() for df in whole] == [n] * len(whole)
    assert mixing.mix_sources(odd_docs, repetition=1.0).count() == n
    assert jaccard_join.one_per_class(odd_docs).count() == n - 2  # one long copy, one repeated row


def test_empty_tables_pass_every_stage(spark, odd_docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars").limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "shard"]
    assert secrets.find_secrets(docs).select(joined("secrets")).count() == 0
    assert chat_format.conversation_digests(
        spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    ).count() == 0
