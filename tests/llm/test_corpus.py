"""Corpus operators against brute-force versions, round trips and odd rows.

All texts, credentials and insults below are made up for these tests.
"""

from __future__ import annotations

import ast
import collections
import hashlib
import math
import pathlib
import random
import re
import sysconfig
import time
import zlib

import numpy as np
import pytest
import xxhash

from slotframe.llm import embeddings, likelihood, mixing, packing, pages, quality, secrets, simhash, tokenfile, toxicity
from slotframe.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, part int, size string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice(["th", "er", "ou", "an", "st", "éa", "ing"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(40)]
    texts[7] = texts[3]
    texts[8] = texts[4] + " more"
    odd = [None, "", " \n\t ", "one", "a b c\x0bd  e", "line a\nline a\n\nline b\nline a", "日本語 テスト 😀 x", "same words here again " * 30]
    return texts + odd + [" ".join(rng.choices(words, k=9000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def roots(items, linked):
    """Smallest member of each group, by comparing every pair."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_quality_counts_match_plain_python(docs, texts):
    got = by_id(quality.document_quality(docs))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[k: k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k: k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert {r["doc_id"] for r in quality.keep_good(docs).select(docs.columns).collect()} == {i for i, r in got.items() if r["kept"]}


def test_simhash_groups_match_all_pairs(docs, texts):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = roots(prints, near)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert {r["doc_id"] for r in simhash.keep_first(docs).collect()} == {i for i in want if want[i] == i}


def test_any_two_close_fingerprints_share_a_block():
    rng = random.Random(1)
    masks = simhash.block_masks(4)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24) * 0.1 * (i % 3)).tolist(), i % 2) for i in range(150)]
    odd = [(200, None, 1), (201, [0.0] * 24, 1), (202, [float("nan")] * 24, 1), (203, rows[0][1], None), (204, rows[0][1], 0), (205, [], 0), (206, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    usable = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows + odd[4:5]]
    near = [(a, b) for a, x, k in usable for b, y, m in usable if a < b and k == m and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    want = roots([r[0] for r in rows + odd], near)
    links = collections.Counter(i for pair in near for i in pair)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.near_vectors(frame).collect()}
    assert near and got == {i: (links[i], want[i], want[i] == i) for i in want}


def test_main_text_leaves_out_everything_around_it(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li>Menu<li>Two</ul></nav>"
        "<div class='cookie-notice'>Accept</div><div><div class=\"story\"><h1>Tom &amp; Ann %d</h1><p>First <b>bold</b>\n text"
        "<p>x &lt; y<br>z %d<script>var a='</p>'</script></div><div>Always the same line</div></div><form>Mail</form>"
        "<section id='comments'><p>Nice post</p></section><footer>End</footer>"
    )
    rows = [(i, f"https://a.example/{i}", page % (i, i)) for i in range(40)] + [(90, None, None), (91, "https://b.example/", ""), (92, "b", "plain &eacute; text")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    want = {i: f"Tom & Ann {i} First bold text x < y z {i}" for i in range(40)} | {90: "", 91: "", 92: "plain é text"}
    assert got == {i: (t, len(t)) for i, t in want.items()}


def test_copied_articles_and_section_headings_stay_content(spark):
    page = "<body><div><h2>Section %d</h2></div><h1>Title %d</h1><p>Story %d</p><section>Same on every page</section></body>"
    articles = [i for i in range(12) for _ in range(20)] + [50, 51]
    rows = [(n, f"https://a.example/{n}", page % (i % 3, i, i)) for n, i in enumerate(articles)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {n: f"Section {i % 3} Title {i} Story {i}" for n, i in enumerate(articles)}


def test_toxic_words_are_learned_and_disguises_seen_through(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "cloud", "table", "window", "garden", "paper", "music"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[5] = rng.choice(["blorgface", "snarkwit"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = frame.select("doc_id", "toxic")
    tests = spark.createDataFrame([(1000, "river BL0RGFаCE stone"), (1001, "river stone"), (1002, None), (1003, "")], "doc_id bigint, text string")
    got = by_id(toxicity.score_documents(frame.drop("toxic").unionByName(tests), labels))
    held = [i for i in range(400) if got[i]["held_out"]]
    assert held and all(got[i]["predicted"] == int(i % 4 == 0) for i in held)
    assert [got[i]["predicted"] for i in (1000, 1001, 1002, 1003)] == [1, 0, 0, 0]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in got.items())


def test_exception_phrases_cancel_matches():
    lexicon = toxicity.Lexicon({" trash ": 5.0}, ["trash can"])
    found = lexicon.automaton()
    assert toxicity.amount(found, toxicity.fold("the trash can")) == 0 < toxicity.amount(found, toxicity.fold("you tr4sh"))


def test_thousands_of_matches_and_phrases_take_one_pass():
    lexicon = toxicity.Lexicon({" trash ": 5.0}, ["trash can"])
    text = toxicity.fold("trash can trash " * 50_000)
    started = time.monotonic()
    assert toxicity.amount(lexicon.automaton(), text) == pytest.approx(5.0 * 50_000 / math.sqrt(1 + text.count(" ") / 50))
    assert time.monotonic() - started < 5


def test_greek_letters_fold_to_the_latin_ones_they_look_like():
    assert toxicity.fold("κit ΝΟΤ ν") == " kit not v "


def test_harmless_phrases_are_learned_from_clean_documents(spark):
    """The made-up insult is also the name of a lamp."""
    rng = random.Random(12)
    plain = ["river", "stone", "cloud", "table", "window", "garden", "paper", "music"]
    rows = []
    for i in range(1500):
        words = rng.choices(plain, k=30)
        if i % 3 == 0:
            words[5] = "blorgface"
        elif i % 50 == 1:
            words[5:7] = ["blorgface", "lamp"]
        rows.append((" ".join(words), int(i % 3 == 0)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.exceptions == ["blorgface lamp"]
    found = lexicon.automaton()
    amounts = [toxicity.amount(found, toxicity.fold(t)) for t in ("a blorgface lamp", "a green lamp blorgface", "a blorgface lamp blorgface")]
    assert amounts[0] == 0 < amounts[1] == amounts[2]


def test_likelihood_counts_and_probabilities(docs, texts):
    got = by_id(likelihood.score_texts(docs, ~toxicity.held_out(10, 0), tokenizer_path(likelihood.VOCABULARY)))
    tokens = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_lattice_sums_over_all_paths():
    lattice = likelihood.Lattice([b" a", b" ", b"a", b"b", b"ab", b" ab"], np.zeros(7))
    lattice.estimate(np.array([3, 1, 2, 2, 1, 1, 4.0]))
    p = dict(zip([*lattice.pieces, "end"], np.exp(lattice.scores)))
    want = (p[b" a"] * p[b"b"] + p[b" "] * p[b"a"] * p[b"b"] + p[b" "] * p[b"ab"] + p[b" ab"]) * p["end"]
    expected = np.zeros(7)
    assert np.exp(lattice.run([b"ab"], expected)[0]) == pytest.approx(want)
    assert expected[-1] == 1 and expected[[0, 1, 5]].sum() == pytest.approx(1)


def test_text_scores_match_a_sum_over_every_segmentation(spark, monkeypatch):
    kept, learn = [], likelihood.learn_pieces
    monkeypatch.setattr(likelihood, "learn_pieces", lambda *args: kept.append(learn(*args)) or kept[-1])
    texts = {1: "the river the stone", 2: "stone river ende", 3: "the unseen word", 4: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = by_id(likelihood.score_texts(docs, docs["doc_id"] < 3, tokenizer_path(likelihood.VOCABULARY)))
    lattice = kept[0]
    chance = dict(zip(lattice.pieces, np.exp(lattice.scores)))

    def spelled(rest):
        return sum(chance.get(rest[:k], 0) * spelled(rest[k:]) for k in range(1, len(rest) + 1)) if rest else math.exp(lattice.scores[-1])

    counts = collections.Counter(w for i in (1, 2) for w in texts[i].split())
    total, new = sum(counts.values()) + 2, likelihood.DISCOUNT * len(counts) + 1
    for i, text in texts.items():
        words = [(max(counts[w] - likelihood.DISCOUNT, 0) + new * spelled(f" {w}".encode())) / (total + 2) for w in text.split()]
        assert got[i]["score"] == pytest.approx(sum(map(math.log10, [*words, 3 / (total + 2)])), rel=1e-5)


def test_long_words_are_summed_like_short_ones(monkeypatch):
    lattice = likelihood.Lattice.from_vocabulary(tokenizer_path(likelihood.VOCABULARY))
    rng = random.Random(15)
    words = [bytes(rng.choices(b"etaoinshr", k=k)) for k in (1, 4, 12) for _ in range(40)]
    together, one_by_one = np.zeros(len(lattice.pieces) + 1), np.zeros(len(lattice.pieces) + 1)
    monkeypatch.setattr(likelihood, "WINDOW", 5)
    assert lattice.run(words, together) == pytest.approx([lattice.run_one(w, one_by_one) for w in words])
    assert together == pytest.approx(one_by_one)
    monkeypatch.undo()
    started = time.monotonic()
    assert lattice.run([bytes(rng.choices(b"etaoinshr", k=1_000_000))], together)[0] < -1e5
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("name", [packing.TOKENIZER, tokenfile.TOKENIZER])
def test_encoder_equals_the_tokenizer(name, texts):
    encoder = TextEncoder(packing.read_definition(name))
    odd = ["  a  b\n\n c\t d ’s it's IT'S x  y\n", " ", "a\r\nb <|endoftext|> x", "É 123 456\n789 don't ×÷ İ", "\x1c a\0b \0c", "'s 't \nx'LL"]
    for text in [t or "" for t in texts.values()] + odd:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_whole_and_tight(docs, texts):
    definition = packing.read_definition(packing.TOKENIZER)
    encoder = TextEncoder(definition)
    rows = packing.pack_documents(docs.unionByName(docs.filter("doc_id = 3")), definition).collect()
    sequences, found = collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]].add((r["start"], r["length"], r["ids_crc32"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    for i, text in texts.items():
        ids, at = encoder.encode(text or "") + bytes(4), 0
        for start, length, crc in sorted(found[i]):
            assert start == at and crc == zlib.crc32(ids[4 * start: 4 * (start + length)])
            at += length
        assert 4 * at == len(ids) and (len(found[i]) == 1 or at > 2048)
    assert len(sequences) <= sum(r["length"] for r in rows) // 2048 + 2


def test_packing_does_not_depend_on_the_order_of_lengths(spark):
    """Long items stored before the short ones that fill them need no more sequences than there are long ones."""
    n, rng = 20_000, random.Random(10)
    longs = [rng.randint(1100, 1900) for _ in range(n)]
    lengths = longs + [max(1, 2000 - x) for x in longs]
    items = spark.createDataFrame(list(enumerate(lengths)), "item bigint, length bigint").coalesce(1)
    rows = packing.pack_items(items).collect()
    used = collections.Counter()
    for r in rows:
        used[r["sequence_id"]] += lengths[r["item"]]
    assert sorted(r["item"] for r in rows) == list(range(2 * n)) and max(used.values()) <= 2048
    assert len(used) <= 1.002 * n


def test_token_codes_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    for ids in ([], [0], [255, 256, 65536, 2**32 - 1], rng.integers(0, 70_000, 3000)):
        ids = np.array(ids, np.uint32)
        codes = tokenfile.TokenCodes(tokenfile.encode_ids(ids))
        assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(codes))]


def test_token_files_hold_all_documents_in_order(docs, texts):
    definition = packing.read_definition(tokenfile.TOKENIZER)
    encoder, at = TextEncoder(definition), 0
    got = by_id(tokenfile.read_token_files(tokenfile.write_token_files(docs, definition)))
    for i in sorted(texts):
        ids = encoder.encode(texts[i] or "") + np.array([1], "<u4").tobytes()
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4


def test_stored_tokens_are_looked_up_by_position(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(tokenfile, "SEGMENT_TOKENS", 1000)
    definition = packing.read_definition(tokenfile.TOKENIZER)
    encoder = TextEncoder(definition)
    ids = np.concatenate([np.append(np.frombuffer(encoder.encode(texts[i] or ""), "<u4"), 1) for i in sorted(texts)])
    files = tokenfile.write_token_files(docs, definition)
    wanted = [*range(0, len(ids), 7), len(ids) - 1, 7, -1, len(ids), None]
    got = tokenfile.tokens_at(files, spark.createDataFrame([(i,) for i in wanted], "position bigint")).collect()
    assert files.count() > 3
    assert sorted(map(tuple, got)) == [(i, ids[i]) for i in sorted({i for i in wanted if i is not None and 0 <= i < len(ids)})]


def test_secrets_match_plain_patterns_and_are_masked(spark):
    key = "k9Xv2LqT7bWz4RmN8cYp1GhD5sFj3AeU"
    rows = [
        (0, 'a Token = "abcd1234efgh" b token: short x😀 AKIAABCDEFGHIJKL12 end'), (1, "deadbeef" * 5 + " password=" + "0123456789abcdef" * 2),
        (2, f"use {key} now"), (3, None), (4, ""), (5, "token=secret: longvalue123 thorerandstationingbleandover path/to/some/2024/long-file-name-here"),
    ]
    patterns = [
        (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = by_id(secrets.find_secrets(docs))
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(patterns) for m in re.finditer(p, text or "") if good(m))
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in secrets.KINDS[:3]] == [sum(s[1] == k for s in spans) for k in range(3)]
    assert got[2]["spans"] == f"random:4:{4 + len(key)}" and "random" not in got[5]["spans"]
    masked = by_id(secrets.redact_secrets(docs))
    assert masked[2]["text"] == "use [secret] now" and masked[3]["text"] is None and masked[0]["text"].endswith("x😀 [secret] end")


def test_ordinary_strings_do_not_hide_random_ones(spark):
    """Made-up keys are found, and slugs are not, however many of both there are."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = "release notes spring summer report annual meeting agenda budget travel guide product".split()
    for keys in (20, 1000):
        rows = [(i, "".join(rng.choices(letters, k=rng.randint(24, 64)))) for i in range(keys)]
        rows += [(i, "-".join(rng.choices(words, k=4)) + "-2024") for i in range(keys, 4 * keys)]
        found = by_id(secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")))
        assert sum(found[i]["n_random"] for i in range(keys)) >= 0.9 * keys
        assert sum(found[i]["n_random"] for i in range(keys, 4 * keys)) <= 0.01 * keys


def test_false_alarms_stay_rare_at_every_length(spark):
    """Ordinary names from the standard library, and made-up random keys, by length."""
    names = set()
    for path in sorted(pathlib.Path(sysconfig.get_paths()["stdlib"]).glob("*.py")) + sorted(pathlib.Path(ast.__file__).parent.glob("*/*.py")):
        if "site-packages" not in path.parts:
            names.update(re.findall(r"\b[A-Za-z][A-Za-z_]{19,}\b", path.read_text("utf8", "ignore")))
    rng = random.Random(13)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = {"".join(rng.choices(letters, k=k)) for k in range(20, 60) for _ in range(50)}
    texts = sorted(names) + sorted(keys)
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    for low, high, missed in ((20, 24, 0.08), (24, 28, 0.03), (28, 99, 0.02)):
        flagged = {kind: [found[i]["n_random"] for i, t in enumerate(texts) if t in kind_of and low <= len(t) < high] for kind, kind_of in (("name", names), ("key", keys))}
        assert len(flagged["name"]) > 300 and np.mean(flagged["name"]) < 0.01
        assert np.mean(flagged["key"]) > 1 - missed


def test_many_and_overlapping_secrets_in_one_text(spark, monkeypatch):
    """Made-up keys; small parts change nothing."""
    rng = random.Random(14)
    hashes = [f"{rng.getrandbits(160):040x}" for _ in range(700)]
    text = "é " + " é ".join(hashes) + " token=AKIAABCDEFGHIJKL12 end"
    docs = spark.createDataFrame([(0, text), (1, hashes[0]), (2, "x " + hashes[1])], "doc_id bigint, text string")
    for size in (secrets.FOLD, 3):
        monkeypatch.setattr(secrets, "FOLD", size)
        assert by_id(secrets.find_secrets(docs))[0]["n_hex"] == 700
        masked = by_id(secrets.redact_secrets(docs))
        assert masked[0]["text"] == "é " + " é ".join(["[secret]"] * 700) + " [secret] end"
        assert (masked[1]["text"], masked[2]["text"]) == ("[secret]", "x [secret]")


def test_keys_of_letters_alone_are_found(spark):
    """Made-up keys without a digit, among long words and long numbers."""
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = [(i, "".join(rng.choices(letters, k=32))) for i in range(200)]
    rows += [(200, "Donaudampfschifffahrtsgesellschaft"), (201, "counterrevolutionaries"), (202, "31415926535897932384626433"), (203, "=" * 40)]
    found = by_id(secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert sum(found[i]["n_random"] for i in range(200)) >= 180
    assert [found[i]["n_random"] for i in range(200, 204)] == [0] * 4


def test_long_strings_are_judged_as_a_whole(spark, monkeypatch):
    """Made-up strings whose beginning differs from the rest; small blocks change nothing."""
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    rows = [(0, "A" * 30 + "".join(rng.choices(letters, k=6000))), (1, "".join(rng.choices(letters, k=256)) + "orderly/words/" * 430)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for block in (secrets.BLOCK, 100):
        monkeypatch.setattr(secrets, "BLOCK", block)
        found = by_id(secrets.find_secrets(docs))
        assert [found[i]["spans"] for i in (0, 1)] == ["random:0:6030", ""]


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), None if i % 3 == 0 else "ab"[i % 2]) for i in range(600)] + [(900, None, "b"), (901, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix(docs).collect()
    sizes = collections.Counter()
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s), key=str) + [None]
    weight, most, total = {s: 1 + k % 3 for k, s in enumerate(names)}, {s: 3 * sizes[s] for s in names}, sum(sizes.values())
    full: set = set()
    while True:  # share out, fill what overflows, and share the rest again
        level = (total - sum(most[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > most[s]}
        if not over:
            break
        full |= over
    source_of, taken = {r[0]: r[2] for r in rows}, collections.Counter()
    for r in got:
        source = source_of[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["target"] == pytest.approx(most[source] if source in full else level * weight[source])
        assert r["source_size"] == sizes[source] and r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - (most[s] if s in full else level * weight[s])) <= 30 for s in names)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())


def test_mix_meets_its_targets_by_halving_alone(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NEWTON_STEPS", 0)
    sizes = spark.createDataFrame([("=a", "a", s) for s in (1, 5, 9, 2000)] + [("=b", "b", 3), ("=b", "b", 700)], "source_key string, source string, size bigint")
    for r in mixing.balance(sizes, mixing.source_targets(sizes)).collect():
        own = {"=a": (1, 5, 9, 2000), "=b": (3, 700)}[r["source_key"]]
        mean = sum(own) / len(own)
        taken = sum(s * 3 / (1 + 2 * math.exp(-min(max(r["multiplier"] * s / mean, -500), 500))) for s in own)
        assert taken == pytest.approx(r["target"], rel=2e-4)


def test_rows_with_null_or_repeated_ids_count_one_by_one(spark):
    """Stages neither lose such rows nor multiply them."""
    words = "river stone cloud table window garden paper music"
    texts = [" ".join(random.Random(i).choices(words.split(), k=40)) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (6, texts[3]), (6, texts[4]), (None, texts[2]), (7, texts[5])]
    docs = spark.createDataFrame([(i, t, "s", 1, 2) for i, t in rows], "doc_id bigint, text string, source string, row int, copies int")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    want = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (6, texts[3]), (6, texts[4]), (7, texts[5])]
    assert collections.Counter((r["doc_id"], r["text"]) for r in kept.collect()) == collections.Counter(want)
    mixed = mixing.take_copies(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == collections.Counter(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    definition = packing.read_definition(packing.TOKENIZER)
    results = [
        quality.document_quality(docs), simhash.near_duplicates(docs), embeddings.near_vectors(vectors), secrets.find_secrets(docs),
        mixing.mix(docs), packing.pack_documents(docs, definition), tokenfile.read_token_files(tokenfile.write_token_files(docs, definition)),
        toxicity.score_documents(docs, spark.createDataFrame([], "doc_id bigint, toxic int")),
        likelihood.score_texts(docs, ~toxicity.held_out(10, 0), tokenizer_path(likelihood.VOCABULARY)),
        pages.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_stages_hand_on_documents(spark, docs):
    import corpus_pipeline

    now = docs
    for _name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, "")
        assert now.columns == docs.columns
        now = spark.createDataFrame(now.collect(), docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, now, "")
    assert packed.agg({"length": "sum"}).first()[0] > 0
