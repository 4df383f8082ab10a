"""Text operators against brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cargolens.llm import (context_mixing, decontamination, id_files, main_text, near_duplicates, packing,
                           quality_rules, repeats, secret_scan, sharding)
from cargolens.llm.html_blocks import page_blocks
from cargolens.llm.mincut import label
from cargolens.llm.tokens import WordEncoder
from cargolens.llm.words import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n int, kept boolean, row int"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_texts() -> list[str | None]:
    """Invented words: plain texts, copies, edited copies, a shared passage, empty, NULL and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(25, 120))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=30))
    texts += [texts[0], texts[0].upper(), texts[1] + " end", f"{texts[2]}\n{shared}", f"{shared} {texts[3]}",
              None, "", " \n\t", "one", "two words", "a b c d " * 3000, texts[4].replace(" ", "\n", 3)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", i, True, i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def low(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts(spark, docs, nothing):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(70, 0, 0), (None, 1, 0)], LABELS)
    found = by_id(quality_rules.quality_verdicts(docs, labels))
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (found[i].base_failed and found[i].kept)
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() > 40
    assert quality_rules.quality_verdicts(nothing, labels).count() == 0


def test_secrets_by_rule_and_by_network(spark, nothing):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    texts = [f"some words password={key(18, '0123456789abcdef')} follow here 2024 and 10.0.0.{i} too" for i in range(150)]
    texts += [None, "", "é token: 'short' api_key=\"abc.def-1\"", "password=token: abcdefghij"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    net = secret_scan.fit_secret_net(docs)
    found = by_id(secret_scan.scan_documents(docs, net))
    assert all(found[i].n_assign == 1 for i in range(150))
    assert found[150].spans == found[151].spans == "" and found[153].n_assign == 0
    assert found[152].spans == "assign:17:35"
    clean = by_id(secret_scan.redact_documents(docs, net))
    assert "password=" not in clean[0].text and clean[0].text.endswith("too") and clean[150].text is None
    assert secret_scan.fit_secret_net(nothing) is None


def test_rule_spans_equal_their_definition(spark):
    # Random pieces of text that look like credentials, made up for the test.
    rng = random.Random(6)
    piece = lambda letters, n: "".join(rng.choices(letters, k=n))
    makers = [lambda: rng.choice(["Password", "api_key", "APIKEY", "token", "secret", "passwd"]) + rng.choice(["=", ": ", '" : "', " "])
              + piece("abcXYZ019+/_.=-", rng.randint(3, 9)), lambda: "AKIA" + piece("ABCZ0189", rng.randint(13, 19)),
              lambda: piece("0123456789abcdef", rng.randint(20, 28)), lambda: piece("é🙂 \n,word", 6)]
    texts = ["".join(rng.choice(makers)() + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    found = by_id(secret_scan.scan_documents(spark.createDataFrame([*enumerate(texts), (200, None)], "doc_id bigint, text string"), None))
    name = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    kinds = [("assign", name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for i, text in enumerate([*texts, ""]):
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        listed = ",".join(f"{kinds[k][0]}:{s}:{e}" for s, k, e in spans)
        assert (found[i].spans, found[i].base_sha256) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_keys_without_digits_reach_the_network(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = [f"some words token={key(24, letters + '0123456789')} follow internationalization of 2024 and 10.0.0.{i} too" for i in range(400)]
    net = secret_scan.fit_secret_net(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    keys = [key(n, letters) for n in (12, 16, 20, 24, 32) for _ in range(20)]
    assert all(secret_scan.other_candidates(f"use {k} here", []) == [(4, 3, 4 + len(k))] for k in keys)
    found = secret_scan.find_spans([f"use {k} here" for k in keys], net)
    assert sum(map(bool, found)) >= 90
    assert secret_scan.find_spans(["some words follow internationalization of 2024"], net) == [[]]


def test_shards_fit_their_limit(docs, nothing, scratch_dir):
    found = sharding.write_shards(docs, f"{scratch_dir}/shards-{os.urandom(4).hex()}", limit=3000).collect()
    assert Counter(r.doc_id for r in found) == Counter(range(len(made_up_texts())))
    size, rows = Counter(), Counter()
    for r in found:
        size[r.shard] += r.n_bytes
        rows[r.shard] += 1
    assert all(size[s] <= 3000 or rows[s] == 1 for s in size)
    assert sharding.assign_shards(nothing).count() == 0


def test_shards_split_only_where_they_must(docs):
    """Equal to splitting one bucket after another on its next bit."""
    sized = [(f"{r.h & (1 << 64) - 1:064b}", r.doc_id, len((r.text or "").encode()))
             for r in docs.selectExpr("xxhash64(doc_id) AS h", "doc_id", "text").collect()]

    def split(rows: list, depth: int) -> dict:
        if sum(n for _, _, n in rows) <= 3000 or len({h for h, _, _ in rows}) == 1:
            return {doc: h[:depth] for h, doc, _ in rows}
        return {d: s for bit in "01" for d, s in split([r for r in rows if r[0][depth] == bit], depth + 1).items()}
    assert {r.doc_id: r.shard for r in sharding.assign_shards(docs, 3000).collect()} == split(sized, 0)


def test_word_encoder_equals_the_tokenizer():
    texts = [*made_up_texts(), "don't  we'll\r\n x's ½ ²³ 1,234.5", "İstanbul ΣΑΣ é", "a  \n b", "<|endoftext|>", "日本語 テスト。🙂"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        plain.encode_special_tokens = True
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in WordEncoder(tokenizer(name)).encode(pa.array(texts))] == want


def test_packing_places_every_token_once(docs, nothing):
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), size=256, packet=32).toPandas()
    for key, at in ((["doc_id"], "start"), (["sequence_id"], "offset")):
        ordered = pieces.sort_values([*key, at])
        assert (ordered.groupby(key).length.cumsum() - ordered.length == ordered[at]).all()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert pieces.doc_id.nunique() == len(made_up_texts())
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes)
    assert packing.pack_documents(nothing, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_mixes_a_hundred_sources_in_every_window(spark):
    """Each source's tokens keep to its share in every window; every piece holds the ids it names."""
    path, rng = tokenizer("byte_bpe_50k.json"), random.Random(8)
    texts = [(i, " ".join(rng.choices(["ship", "grain", "harbour", "é", "noon"], k=60)), f"s{i % 100}") for i in range(600)]
    targets = {"s7": 0.05, "s99": 0.02}
    pieces = packing.pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string, source string"), path, targets, 1024, 4).toPandas()
    encode = Tokenizer.from_file(path)
    ids = {i: np.array([*encode.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t, _ in texts}
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32 for r in pieces.itertuples())
    # Until the first of them is used up; windows and rounds may be a few packets apart.
    lasting = min(int(sum(len(ids[i]) for i, _, s in texts if s == source) / (share * 1024)) - 1 for source, share in targets.items())
    found = pieces[pieces.sequence_id < lasting].pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    assert lasting > 3 and len(found.columns) == 100
    for source in found.columns:
        want = 1024 * targets.get(source, 0.93 / 98)
        assert abs(found[source] - want).max() <= 16, source


def test_near_duplicates_equal_brute_force(docs, nothing):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(low(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    home = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                    home[i] = home[j] = min(home[i], home[j])
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == home
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_main_text_leaves_boilerplate_out(spark):
    html = ("<title>t</title><nav><a href=x>Home</a></nav><div class='ad'>Buy this now, it is good.</div><article><h1>A &amp; B</h1>"
            "<p>First  part,<br>with more.<p>Second.</article><div id=comments><p>Nice post!</p></div><script>'</p>'</script><footer>&copy; x</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (3, "u", "<p")], "page_id bigint, url string, html string")
    found = main_text.extract_main_text(pages).collect()
    assert found[0].text == "A & B\nFirst part, with more.\nSecond."
    assert len(found) == 4 and found[1].text == "" and found[1].n_chars == 0


def test_main_text_whatever_the_page_is_called(spark):
    story = "<h1>Ships</h1><p>The first ship came in at noon, full of grain.</p><p>It left again, empty, the next day.</p>"
    rest = "<nav><a href=x>Home</a></nav>{}<div id=comments><article><p>Nice post, thank you.</p></article></div><footer>&copy; x</footer>"
    around = ["<body class='single has-sidebar'><article>{}</article></body>", "<main class='content no-sidebar'>{}</main>",
              "<article class='post tag-search'>{}</article>", "<div class='page comments-open'><article>{}</article></div>",
              "<div class='nav-left'><article>{}</article></div>", "<form id=page><div class=content>{}</div></form>"]
    pages = [(k, "u", rest.format(a.format(story))) for k, a in enumerate(around)]
    pages.append((len(pages), "u", "<form id=all class=search>" + rest.format(f"<div class=content>{story}</div>") + "</form>"))
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    want = "Ships\nThe first ship came in at noon, full of grain.\nIt left again, empty, the next day."
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(pages)), want)


def test_main_text_without_adverts_inside_the_article(spark):
    """Invented pages with a part between two paragraphs that reads like them."""
    story = ["The first ship came in at noon, full of grain from the south.", "It left again, empty, the next day, and nobody saw it go."]
    parts = ["<div class='ad'>Buy the new lamp today, it is bright, cheap and good.</div>",
             "<form class='newsletter'><p>Get our letter, every week, free of charge.</p></form>",
             "<div class='cookie-notice'>We use cookies, as all pages do, to know you.</div>", "<div class='chapter'></div>"]
    pages = [(k, "u", f"<nav><a href=x>Home</a></nav><article><h1>Ships</h1><p>{story[0]}</p>{part}<p>{story[1]}</p></article><footer>x</footer>")
             for k, part in enumerate(parts)]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(parts)), "\n".join(["Ships", *story]))


@pytest.mark.parametrize("piece", ["<a ", "<a '", '<a "', "<script ", "<!", "<p>x", "<b>'"])
def test_long_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = 7
        lean = rng.normal(0, 1, n).tolist()
        edges = [(a, b, float(rng.random())) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda s: (sum(-v if yes else v for v, yes in zip(lean, s)) / 2
                          + sum(c for a, b, c in edges if s[a] != s[b]))
        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert cost(label(lean, edges)) == pytest.approx(best)


def check_repeats(found: dict, texts: list[str | None]) -> None:
    seen = set()
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            if run in seen:
                gone.update(range(k, k + 20))
            seen.add(run)
        assert found[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))


def test_repeats_equal_brute_force(docs, nothing):
    check_repeats(by_id(repeats.drop_repeats(docs)), made_up_texts())
    assert repeats.drop_repeats(nothing).count() == 0


def test_repeats_of_passages_cut_anywhere(spark):
    """Texts pieced together from stretches of earlier ones, so that neighbours of a passage come from different texts."""
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(200)) for _ in range(12)]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 7)):
            words = rng.choice(texts).split()
            start = rng.randrange(len(words))
            parts += words[start:start + rng.randint(8, 70)] + [f"new{rng.randrange(9999)}"] * rng.randint(0, 2)
        texts.append("  ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    check_repeats(by_id(repeats.drop_repeats(docs)), texts)


def test_equal_hashes_of_different_words_remove_nothing(spark, monkeypatch):
    """The second text is proposed as a copy of the first, as if all hashes were equal; only its real copy goes."""
    first, other = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "ab")
    texts = [first, f"{other} {' '.join(first.split()[5:30])}"]
    whole = [int(repeats._text_hashes(next(text_slices(pa.array([t]))))[0]) for t in texts]
    proposed = spark.createDataFrame([(1, 0, whole[0], 0, 0, 31), (1, 0, whole[0], 55, 5, 29)],
                                     "doc bigint, source bigint, text bigint, shift int, low int, high int")
    monkeypatch.setattr(repeats, "matches", lambda docs: proposed)
    found = by_id(repeats.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert (found[0].n_removed, found[1].n_removed, found[1].kept) == (0, 25, other)


def test_repeated_ids_lose_only_their_own_repeats(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(1, " ".join(words[:40])), (5, " ".join(words[100:103] + words[:30])), (5, " ".join(words[140:200])), (None, " ".join(words[150:175]))]
    found = repeats.drop_repeats(spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 25, 0), (1, 40, 0), (1, 40, 0), (5, 33, 30), (5, 60, 25)]


def test_language_model_scores(docs, nothing):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {i: [*WORD.findall(low(t)), None] for i, t in enumerate(made_up_texts())}
    counts = Counter(w for i, ws in tokens.items() if not held(i) for w in ws)
    total = sum(counts.values())
    for i, r in by_id(context_mixing.score_documents(docs)).items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known) == (held(i), len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]))
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score <= 0
    assert context_mixing.score_documents(nothing).count() == 0


def test_contexts_keep_large_counts(spark):
    one = next(i for i in range(20) if not context_mixing.held_out([i])[0])
    docs = spark.createDataFrame([(one, "x x x x x x x x x y " * 80_000)], "doc_id bigint, text string")
    counts = context_mixing.token_counts(docs).toPandas()
    hashes, n = counts.token.to_numpy().view(np.uint64), counts.n.to_numpy()
    codes = context_mixing.Codes.of(hashes, n, n.sum())
    seen = context_mixing.context_tables(docs, codes)
    assert (seen.sum((1, 2)) == np.diff(codes.first)[codes.places(hashes)] @ n).all()
    first = seen[2][seen[2].sum(1).argmax()]
    assert sorted(first.tolist()) == [80_001, 720_000]
    assert abs(context_mixing.Mixer.pack(*first) >> 2) / 512 == pytest.approx(np.log(9), abs=0.01)


def test_mixing_is_learned_from_every_training_document(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the w{i % 7} of w{i % 3}") for i in range(1_500)], "doc_id bigint, text string")
    counts, sums = context_mixing.token_counts(docs).toPandas(), []
    codes = context_mixing.Codes.of(counts.token.to_numpy().view(np.uint64), counts.n.to_numpy(), counts.n.sum())
    correct = context_mixing.Mixer.correct
    monkeypatch.setattr(context_mixing.Mixer, "correct", lambda mixer, found: (sums.append(found), correct(mixer, found)))
    mixer = context_mixing.fit_mixer(docs, codes)
    bits = np.diff(codes.first)[codes.places(counts.token.to_numpy().view(np.uint64))] @ counts.n.to_numpy()
    assert sums[0][2].sum() == bits and np.isfinite(mixer.weights).all() and (mixer.weights != np.float32(0.4)).any()


def test_id_files_round_trip(docs, nothing, scratch_dir):
    folder = f"file://{scratch_dir}/ids-{os.urandom(4).hex()}"
    found = sorted(id_files.read_id_files(id_files.write_id_files(docs, tokenizer("word_bpe_49k.json"), folder)).collect(), key=lambda r: r.doc_id)
    plain, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    for r, text in zip(found, made_up_texts(), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    for bits in (1, 7, 16, 17):
        ids = np.random.default_rng(0).integers(0, 1 << bits, 999).astype(np.uint32)
        assert (id_files.unpack(id_files.pack(ids, bits), bits, 999) == ids).all()
    assert id_files.read_id_files(id_files.write_id_files(nothing, tokenizer("word_bpe_49k.json"), folder)).count() == 0


def test_leaks_exact_and_edited(spark, docs, nothing):
    texts = made_up_texts()
    item = " ".join(WORD.findall(texts[5])[3:23])
    edited = WORD.findall(texts[6])[2:26]
    edited[7], edited[15] = "changed", "other"
    bench = spark.createDataFrame([(1, item), (2, " ".join(edited)), (3, None), (4, ""), (5, "nowhere to be found in any text")],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(5, 1), (6, 2)}
    assert {5, 6}.isdisjoint(by_id(decontamination.drop_leaks(docs, bench)))
    assert decontamination.find_leaks(nothing, bench).count() == 0


def test_leaks_with_every_few_words_changed(spark, docs):
    # The items are deliberately altered copies, made up for the test.
    rows = []
    for every in (4, 5, 6):
        words = WORD.findall(made_up_texts()[10 + every])[:24]
        rows.append((every, " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(words))))
    found = decontamination.find_leaks(docs, spark.createDataFrame(rows, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(14, 4), (15, 5), (16, 6)}


def test_network_learns_from_every_labelled_token(spark, monkeypatch):
    # Made-up keys; 3000 of them and as many numbers, in parts of 1000.
    rng = random.Random(5)
    texts = [f"password={''.join(rng.choices(string.ascii_letters + string.digits, k=20))} on day {rng.randrange(10**5, 10**6)}" for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert secret_scan.labelled_findings(docs).groupBy("label").count().orderBy("label").collect() == [(0, 3000), (1, 3000)]
    monkeypatch.setattr(secret_scan, "PART_ROWS", 1000)
    learned = []
    train = secret_scan._train
    monkeypatch.setattr(secret_scan, "_train", lambda examples, *rest: learned.append(examples.count()) or train(examples, *rest))
    net = secret_scan.fit_secret_net(docs)
    held = secret_scan.labelled_findings(docs).where("place % 5 = 0").toArrow()
    assert learned == [6000 - held.num_rows]
    right = net.accepts(secret_scan._windows_of(held)) == (held.column("label").to_numpy() == 1)
    assert right.mean() > 0.97
