"""The text operators on small tables: against brute force, round trips and held-out rows.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlink.llm import bitpack, fingerprint, mixing, near_dedup, packing, pii, quality_fm, rule_ledger, sharding, toxicity
from meterlink.llm.text import TokenIds, word_shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row int, key string, at int"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts: list, ids: list | None = None, source: str | None = "a"):
    """Documents with further columns whose names operators might use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None, source, None, 0.5, 7, "k", 1) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n", "word", "a  b   c \n d", "x" * 5000, "same text", "same text", "héllo wörld ☃ 𝄞", "tab\there", "<|endoftext|> a"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a long word, repeated rows, a repeated and a missing id."""
    return table(spark, [*ODD, "same text"], [*range(len(ODD) - 1), None, 8])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# -- token ids, token files, packing --------------------------------------------------

def reference_ids(tokenizer: str, texts: list, end: int) -> list[list[int]]:
    whole = Tokenizer.from_file(tokenizer)
    return [whole.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_token_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b1", "é", "'s", ".", " ", " ", "\n", "\t", "  the"], k=rng.randint(0, 20))) for _ in range(2000)]
    got = TokenIds(tokenizer, memory=50).encode(texts)
    want = reference_ids(tokenizer, texts, 0)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w[:-1] for w in want]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 25, 32])
def test_bit_packing_round_trip(bits):
    for n in (0, 1, 8, 9, 1000):
        ids = np.random.default_rng(n).integers(0, 2**bits, n, dtype=np.uint64).astype("<u4")
        packed = bitpack.pack(ids, bits)
        assert len(packed) == -(-n * bits // 8)
        assert (bitpack.unpack(packed, n, bits) == ids).all()


def test_token_files_give_back_all_ids_in_order(spark, odd, empty, tokenizer, scratch):
    bitpack.write_tokens(spark, odd, f"file:{scratch}/odd", tokenizer, 2)
    got = sorted(bitpack.read_tokens(spark, f"file:{scratch}/odd").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        assert r.start == at
        at += len(r.ids) // 4
    want = Counter(tuple(w) for w in reference_ids(tokenizer, [r.text for r in odd.collect()], 2))
    assert Counter(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    bitpack.write_tokens(spark, empty, f"file:{scratch}/none", tokenizer, 2)
    assert bitpack.read_tokens(spark, f"file:{scratch}/none").count() == 0


def test_token_file_random_access(scratch):
    ids = np.arange(30_000, dtype="<u4")
    bitpack._write(f"file:{scratch}/f.bin", iter([(5, ids[:10].tobytes()), (None, ids[10:].tobytes())]), 15)
    file = bitpack.TokenFile(f"file:{scratch}/f.bin")
    assert file.ids(8190, 20_001).tolist() == list(range(8190, 20_001))
    assert file.has_id.tolist() == [True, False]


def test_packing_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for capacity in (5, 16, 100):
        lengths = [rng.randint(1, capacity) for _ in range(500)]
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            room = min(fits) if fits else capacity
            if fits:
                rooms.remove(room)
            rooms.append(room - n)
        plan = packing.best_fit_plan(Counter(lengths), capacity)
        used = set()
        for r in plan:
            total = Counter(lengths)[int(r["length"])]
            later = [x["first"] for x in plan if x["length"] == r["length"] and x["first"] > r["first"]]
            n = min(later, default=total) - r["first"]
            used |= {int(r["sequence"] + j // r["each"]) for j in range(n)}
        assert len(used) == len(rooms)


def test_packed_documents_lose_nothing_and_never_overlap(spark, odd, empty, tokenizer):
    long = table(spark, [" ".join(words(900, 5)), *[" ".join(words(n, n)) for n in range(1, 40)]], range(100, 140))
    docs = odd.unionAll(long)
    placed = packing.pack_documents(spark, docs, tokenizer, 0, capacity=64, with_ids=True).persist()
    rows = placed.collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) == r.ids_crc32
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    want = reference_ids(tokenizer, [r.text for r in docs.collect()], 0)
    assert sum(r.length for r in rows) == sum(map(len, want))
    pieces = sorted((r for r in rows if r.doc_id == 100), key=lambda r: r.piece)
    assert [i for r in pieces for i in np.frombuffer(r.ids, "<u2").tolist()] == want[docs.collect().index(long.collect()[0])]
    assert all(r.length == 64 for r in pieces[1:])
    built = packing.sequences(placed).collect()
    assert {r.sequence_id: r.n_tokens for r in built} == {s: sum(n for _, n in p) for s, p in by_sequence.items()}
    assert all(len(r.ids) == 2 * r.n_tokens for r in built)
    assert packing.pack_documents(spark, empty, tokenizer, 0).count() == 0


# -- near duplicates and fingerprints ---------------------------------------------------

def test_near_duplicates_are_the_links_of_brute_force(spark):
    texts = []
    for k in range(30):
        base = words(150, 100 + k)
        texts.append(" ".join(base))
        for n, at in ((1, 20), (2, 70), (12, 3)):
            changed = base.copy()
            for j in range(n):
                changed[(at + 11 * j) % 150] = f"zz{k}{n}{j}"
            texts.append(" ".join(changed).upper())
    texts += [texts[0]] * 40
    docs = table(spark, texts)
    classes = {r.doc_id: bytes(r.class_key) for r in near_dedup.near_duplicates(spark, docs).collect()}
    sets = [set(word_shingles([t], 5)[0].tolist()) for t in texts]
    for i in range(120):
        for j in range(i):
            like = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            if like > 0.86:
                assert classes[i] == classes[j], (i, j, like)
            if like < 0.3:
                assert classes[i] != classes[j], (i, j, like)
    kept = near_dedup.one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(classes.values()))


def test_near_duplicates_in_a_large_band_are_all_found(spark, monkeypatch):
    """Two texts that are alike only to each other, in bands with far more documents than leaders."""
    monkeypatch.setattr(near_dedup, "LEADERS", 2)
    monkeypatch.setattr(near_dedup, "PAIR_BLOCK", 7)
    shared = words(300, 1)
    texts = [" ".join(shared + words(45, 500 + k)) for k in range(300)]
    texts.append(texts[0] + " zz")
    # A single draw, for most texts from what all share: the two meet in a large band only.
    found = near_dedup.near_duplicates(spark, table(spark, texts), bands=1, rows=1).collect()
    classes = {r.doc_id: bytes(r.class_key) for r in found}
    assert classes[0] == classes[300]
    assert len(set(classes.values())) == 300


def test_copies_of_a_text_do_not_raise_the_threshold(spark):
    """Four changed words: a plain similarity of 0.81, however often the text is repeated."""
    base = words(200, 9)
    changed = [f"zz{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    texts = [" ".join(base)] * 300 + [" ".join(changed)] + [" ".join(words(200, 2000 + k)) for k in range(600)]
    classes = {r.doc_id: bytes(r.class_key) for r in near_dedup.near_duplicates(spark, table(spark, texts)).collect()}
    assert classes[0] == classes[300]
    assert len(set(classes.values())) == 601


def test_near_duplicates_of_odd_rows(spark, odd, empty):
    kept = [r.text for r in near_dedup.one_of_each(spark, odd).collect()]
    assert kept.count("same text") == 1
    # A null and an empty text are equal; the other texts without words differ from them.
    assert sum(t in (None, "") for t in kept) == 1
    assert {" ", "\n\n", "word"} <= set(kept)
    assert near_dedup.one_of_each(spark, empty).count() == 0


def test_fingerprints_estimate_and_merge(spark, odd):
    a, b = " ".join(words(600, 1)), " ".join(words(600, 2))
    runs = lambda t: {t[i : i + fingerprint.WIDTH] for i in range(len(t) - fingerprint.WIDTH + 1)}
    half = a[: len(a) // 2] + b[: len(b) // 2]
    sa, sb, sh = fingerprint.sketches([a, b, half])
    true = len(runs(a) & runs(half)) / len(runs(a) | runs(half))
    assert abs(fingerprint.resemblance(sa, sh) - true) < 0.12
    assert fingerprint.resemblance(sa, sb) < 0.05
    assert abs(fingerprint.distinct_runs(sa) / len(runs(a)) - 1) < 0.3
    assert fingerprint.containment(fingerprint.sketches([a[:1500]])[0], sa) > 0.8
    first, second = fingerprint.sketches([a[:2000], a[2000 - fingerprint.WIDTH + 1 :]])
    assert (fingerprint.merge(first, second) == sa).all()
    assert (fingerprint.from_text(fingerprint.to_text(sa)) == sa).all()
    found = odd.select("text", fingerprint.fingerprint("text").alias("f")).collect()
    assert {r.f for r in found if not r.text} == {""}
    assert len({r.f for r in found if r.text == "same text"}) == 1


# -- surrogates -------------------------------------------------------------------------

def test_surrogates_keep_format_identity_and_distinctness(spark, odd, empty):
    people = [f"a{i}@b.org" for i in range(60)]
    texts = [
        "Mail Bob.Gray@corp.org, again bob.gray@corp.org. Call +1 (555) 123-4567 or 1-555-123-4567.",
        "Mr John Gray met Mrs Anna Gray; г-жа Иванова.",
        "card 4111 1111 1111 1111 at 10.1.2.3",
        " ".join(people),
        "bob.gray@corp.org",
        "nothing to see, version 2.0",
    ]
    docs = table(spark, texts)
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, docs, "secret").collect()}
    mail = re.findall(r"\S+@\S+\w", got[0])
    assert mail[0] == mail[1] == got[4] and "gray" not in got[0].lower()
    phones = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or 1-(\d{3})-(\d{3})-(\d{4})", got[0]).groups()
    assert phones[:3] == phones[3:] != ("555", "123", "4567")
    names = re.fullmatch(r"Mr (\w+) (\S+) met Mrs (\w+) (\S+); г-жа ([А-я-]+)\.", got[1]).groups()
    assert names[1] == names[3] != "Gray" and names[0] in pii.NAMES["given m latin"] and names[2] in pii.NAMES["given f latin"]
    assert names[4] in pii.NAMES["surname f cyrillic"]
    card = re.search(r"card ((?:\d{4} ){3}\d{4}) at", got[2])[1].replace(" ", "")
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0
    assert len(set(got[3].split())) == 60 and not set(got[3].split()) & set(people)
    assert got[5] == texts[5]
    assert pii.replace_personal_data(spark, docs, "secret").columns == docs.columns
    assert Counter(pii.replace_personal_data(spark, odd, "x").collect()) == Counter(odd.collect())
    assert pii.replace_personal_data(spark, empty, "x").count() == 0


def test_numbers_are_found_in_brackets_in_quotes_and_at_both_ends(spark):
    """All numbers are made up for the test."""
    numbers = ["10.1.2.3", "4111111111111111", "4111 1111 1111 1111", "555-123-4567", "(555) 123-4567", "123-45-6789"]
    numbers += ["+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "+44 (0)20 7946 0958", "+49 30 123456"]
    frames = ["{}", "({})", '"{}"', "'{}'", "{} is it", "it is {}", "it is {}."]
    texts = [f.format(n) for n in numbers for f in frames]
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, table(spark, texts), "secret").collect()}
    for i, text in enumerate(texts):
        number, frame = numbers[i // len(frames)], frames[i % len(frames)]
        before, after = frame.split("{}")
        assert got[i].startswith(before) and got[i].endswith(after), (text, got[i])
        new = got[i][len(before) : len(got[i]) - len(after)]
        assert new != number, text
        if number != "10.1.2.3":
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number), (text, new)
    plain = ["on 01.02.2024 10:30", "add +100 or +12", "version 2.0 (2024)", "rows 10 20 30 40"]
    assert {r.text for r in pii.replace_personal_data(spark, table(spark, plain), "secret").collect()} == set(plain)


def test_secrets_are_found_in_any_case_and_without_quotes(spark):
    """All secrets are made up for the test."""
    secret = "9233A8ECx77q"
    frames = ['TOKEN = "{}"', "Password: '{}'", "API_KEY={}", "export password={} now", "Secret: {}.", "token={}, next", '{{"key": "{}"}}']
    docs = table(spark, [f.format(secret) for f in frames])
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, docs, "secret").collect()}
    new = re.search(r'"(.*)"', got[0])[1]
    assert new != secret and len(new) == len(secret)
    assert [got[i] for i in range(len(frames))] == [f.format(new) for f in frames]
    plain = "The key: understanding it."
    assert pii.replace_personal_data(spark, table(spark, [plain]), "secret").first().text == plain


def test_names_without_title_follow_those_with_one(spark):
    """All names are made up for the test."""
    texts = ["Mr John Gray called. Gray said: John's gray hat, a Gray-led team.\nMrs Gray left.", "Gray and John stay: no title here, a@b.org."]
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, table(spark, texts), "secret").collect()}
    given, surname = re.match(r"Mr (\S+) (\S+) called", got[0]).groups()
    assert given != "John" and surname != "Gray"
    assert got[0] == texts[0].replace("John", given).replace("Gray", surname)
    assert got[1].startswith("Gray and John stay")


def test_names_in_other_forms_are_found_whole(spark):
    """All names are made up for the test."""
    names = ["Mr McDonald", "Mrs Anna Maria Gray", "Mr J. Smith", "MR SMITH", "Mr O'Brien", "Mr O’Brien", "Prof. Gray", "Dr. J.R. Hill-Gray"]
    texts = [f"Yesterday {n} called, as ever." for n in names]
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, table(spark, texts), "secret").collect()}
    for i, n in enumerate(names):
        title, *old = n.split()
        new = re.fullmatch(rf"Yesterday {re.escape(title)} (.*) called, as ever\.", got[i])[1].split()
        assert len(new) == len(old) and not {w.strip(".").lower() for w in new} & {w.lower() for w in old}, (n, got[i])
        assert [w.endswith(".") for w in new] == [w.endswith(".") for w in old]
    assert re.search(r"Mr \S+ (\S+)", got[2])[1].upper() == re.search(r"MR (\S+)", got[3])[1]


def test_one_person_keeps_one_name_whatever_the_title(spark):
    """All names are made up for the test."""
    text = "Dr Anna Gray met Mrs Anna Gray. ANNA GRAY left; Prof Anna Gray stayed."
    got = pii.replace_personal_data(spark, table(spark, [text]), "secret").first().text
    given, surname = re.match(r"Dr (\S+) (\S+) met", got).groups()
    assert given in pii.NAMES["given f latin"]
    assert got == text.replace("Anna", given).replace("Gray", surname).replace("ANNA", given.upper()).replace("GRAY", surname.upper())


def test_typographic_marks_do_not_hide_or_split_what_they_enclose(spark):
    """All numbers and addresses are made up for the test."""
    frames = ["“{}”", "—{}", "„{}“", "«{}»", "Tel.{}", "Tel.: {}"]
    docs = table(spark, [f.format("555-123-4567") for f in frames] + ["“bob.gray@corp.org” and bob.gray@corp.org", "at fe80::1ff:fe23:4567:890a now", "std::max(a, b) at 10:30:45"])
    got = {r.doc_id: r.text for r in pii.replace_personal_data(spark, docs, "secret").collect()}
    number = got[0].strip("“”")
    assert number != "555-123-4567" and [got[i] for i in range(len(frames))] == [f.format(number) for f in frames]
    one, other = got[6].split(" and ")
    assert one.strip("“”") == other != "bob.gray@corp.org"
    assert re.fullmatch(r"at [0-9a-f]{4}::[0-9a-f]{3}:[0-9a-f]{4}:\d{4}:[0-9a-f]{4} now", got[7]) and "fe80" not in got[7]
    assert got[8] == "std::max(a, b) at 10:30:45"


# -- shards, rules, mixing ------------------------------------------------------------------

def test_shards_follow_weights_and_only_changed_subtrees_move(spark, odd):
    from pyspark.sql import functions as F

    tree = {"a": {"r": {0: 1, 1: 3}}, "b": {"s": {2: 2}, "t": {3: 2, 4: 0}}}
    grown = tree | {"c": {"u": {5: 2}}}
    keys = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), tree).alias("x"), sharding.shard_of(F.col("id"), grown).alias("y"))
    rows = keys.collect()
    share = Counter(r.x for r in rows)
    assert all(abs(share[s] / 20_000 - w / 8) < 0.02 for s, w in ((0, 1), (1, 3), (2, 2), (3, 2), (4, 0)))
    assert {r.y for r in rows if r.x != r.y} == {5}
    slots = sharding.number_slots(spark, odd.withColumn("shard", sharding.shard_of(F.col("doc_id"), tree)))
    found = defaultdict(list)
    for r in slots.collect():
        found[r.shard].append(r.slot)
    assert sum(map(len, found.values())) == odd.count()
    assert all(sorted(s) == list(range(len(s))) for s in found.values())


def test_rule_measurements_equal_brute_force(spark, odd, empty):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", "a b c", "#", "!", " ", " ", "\n", "x y\n", "É"], k=rng.randint(0, 120))) for _ in range(200)]
    for r in rule_ledger.measure(table(spark, texts).unionAll(odd)).where("doc_id is not null").collect():
        if r.doc_id != 8 and len(texts) > r.doc_id >= len(ODD):
            t = texts[r.doc_id]
            w = re.findall(r"[^\x20\x09-\x0D]+", t)
            times = Counter(zip(w, w[1:], w[2:]))
            covered = {j for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
            lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert rule_ledger.measure(empty).count() == 0


def test_ablation_counts_what_single_rules_reject(spark):
    texts = ["one two", " ".join(words(80, 1)), "same three words " * 30, "### " + " ".join(f"{w}#" for w in words(80, 2))]
    ledger = rule_ledger.measure(table(spark, texts))
    assert [r.ok for r in ledger.orderBy("doc_id").select(rule_ledger.passes("prose-1").alias("ok")).collect()] == [False, True, False, False]
    found = {r.rule: (r.rejected, r.rejected_alone) for r in rule_ledger.ablation(ledger, "prose-1").collect()}
    assert found["few_words"] == (1, 1) and found["repeated_windows"] == (1, 1) and found["symbols"] == (1, 1)


def test_mix_flattens_sources_and_keeps_every_document(spark, odd, empty):
    docs = table(spark, ["x" * 400] * 300, source="big").unionAll(table(spark, ["y" * 400] * 100, range(300, 400), None)).unionAll(odd)
    rows = mixing.mix_sources(spark, docs, max_repeats=2.0, block_tokens=5000).collect()
    used = Counter(r.row.doc_id for r in rows if r.row.doc_id is not None)
    assert set(used) == {r.doc_id for r in docs.collect() if r.doc_id is not None}
    tokens = Counter()
    for r in rows:
        tokens[r.source] += r.tokens
    assert tokens["big"] == 30_000 and 10_000 < tokens[None] <= 20_000
    blocks = Counter()
    for r in rows:
        blocks[r.block] += r.tokens
    assert all(abs(n - 5000) < 1600 for b, n in blocks.items() if b < max(blocks) - 1)
    assert mixing.mix_sources(spark, empty).count() == 0


def test_exponent_meets_its_target():
    tokens = {"a": 1000, "b": 100, "c": 10}
    x = mixing.find_exponent(tokens, max_repeats=3)
    assert max(mixing.repeats(tokens, x).values()) == pytest.approx(3, abs=1e-6)
    target = mixing.entropy(mixing.weights(tokens, 0.5))
    assert mixing.find_exponent(tokens, 1e9, target) == pytest.approx(0.5, abs=1e-6)


# -- classifiers ----------------------------------------------------------------------------

def test_toxicity_model_on_unseen_documents(spark, odd, empty):
    rng = random.Random(6)
    texts, toxic = [], []
    for k in range(400):
        w = words(60, 1000 + k)
        bad = k % 4 == 0
        for _ in range(4 if bad else 0):
            w.insert(rng.randrange(60), rng.choice(["idiot", "moron", f"qrx{rng.choice(w)}"]))
        texts.append(" ".join(w))
        toxic.append(int(bad))
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i < 300], "doc_id long, toxic int")
    model = toxicity.fit(spark, docs, labels)
    rows = model.score(docs.where("doc_id >= 300")).collect()
    assert sum((r.score >= 0.7) == toxic[r.row.doc_id] for r in rows) >= 97
    scored = model.score(odd).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert model.score(empty).count() == 0
    assert {r.score for r in toxicity.fit(spark, docs, labels.where("false")).score(odd).collect()} == {0.0}


def test_factorisation_machine_scores_by_its_definition_and_learns(spark, odd, empty):
    rng = np.random.default_rng(1)
    machine = quality_fm.FactorisationMachine(0.1, rng.normal(size=quality_fm.SIZE), rng.normal(size=(quality_fm.SIZE, 3)))
    texts = ["a few words here", "", " ".join(words(50, 3))]
    for text, p in zip(texts, machine.probabilities(texts), strict=True):
        _, f, v = quality_fm.sparse_features([text])
        pairs = sum(machine.factors[f[i]] @ machine.factors[f[j]] * v[i] * v[j] for i in range(len(f)) for j in range(i))
        assert p == pytest.approx(1 / (1 + np.exp(-(0.1 + machine.linear[f] @ v + pairs))))
    good = [" ".join(words(80, k)) + "." for k in range(150)]
    poor = [" | ".join(words(80, k)).upper() + "!!" for k in range(150)]
    docs = table(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    model = quality_fm.fit(spark, docs, labels)
    rows = model.score(docs.where("doc_id % 3 = 0")).collect()
    assert sum((r.score >= 0.5) == (r.row.doc_id < 150) for r in rows) >= 98
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert model.score(empty).count() == 0


def test_lexicon_is_the_same_however_few_terms_a_task_holds(spark, monkeypatch):
    rows = [(" ".join(words(20, i % 7) + words(3, 100 + i)), float(i % 7 < 2)) for i in range(60)]
    sample = spark.createDataFrame(rows, "text string, y double").coalesce(1)
    whole = toxicity.learn_lexicon(sample)
    monkeypatch.setattr(toxicity, "REMEMBERED", 50)
    parts = toxicity.learn_lexicon(sample)
    assert whole.counts and parts.counts == whole.counts
    for w in words(500, 1):
        parts.weight(w)
    assert len(parts._known) <= 50
