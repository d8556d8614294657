"""Operators with exact results against plain versions and round trips, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarrydex.llm import mixing, near_duplicates as near, personal_data, quality_rules
from quarrydex.llm.bpe import Merges, encode_and_decode
from quarrydex.llm.chunks import BATCH_ROWS
from quarrydex.llm.fingerprints import combine, likeness, pack, unpack, vectors
from quarrydex.llm.jobs import BYTE_BPE, WORD_BPE, tokenizer_file, write_and_check_token_files
from quarrydex.llm.near_duplicates import keep_one_of_each_group, near_duplicates, rare_shingles
from quarrydex.llm.token_files import document_starts, write_token_files
from tests.llm.rows import documents

ODD_TEXTS = [
    "Plain words, it's 1999.",
    "ＦＵＬＬ width İstanbul ΣΑΣ ß é é",
    "<|endoftext|> in a text <|startoftext|>",
    "tabs\t\tand  spaces \n\n ends ",
    "emoji 🙂🙂 and   hard   spaces　x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "don't WE'LL they've 'tis",
    "",
    None,
]


def _random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    parts = ["the", "ing", "é", "Qx", " ", " ", "  ", "\n", "zz", "12", "!", "'s", "tion", "#", "ß", "ü", "un"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 60))) for _ in range(n)]


def test_word_bpe_equals_the_library(spark):
    texts = ODD_TEXTS + _random_texts(150)
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    found = {r.doc_id: r.ids for r in encode_and_decode(documents(spark, texts), tokenizer_file(WORD_BPE), True).collect()}
    for i, text in enumerate(texts):
        assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_hold_the_texts_in_order(spark, tmp_path):
    texts = ODD_TEXTS + _random_texts(150)
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, texts), path, tokenizer_file(BYTE_BPE), 2)
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    starts = {r.doc_id: r.start for r in document_starts(spark, path).collect()}
    at = 0
    for row in sorted(spark.read.parquet(path).collect(), key=lambda r: r.doc_id):
        assert row.ids == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert starts[row.doc_id] == at
        at += row.n_tokens


def test_identifiers_have_their_places(spark):
    texts = ["é🙂 a.b@x-y.com.", "at 1.2.3.4.5.6.7.8 and 256.1.1.1", "card 4111 1111-1111 1111, not 4111111111111112", "+1 (555) 010-9999 +1234", None]
    found = personal_data.find_personal_data(documents(spark, texts))
    rows = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_text(found["base"]).alias("s")).collect()}
    assert rows == {0: "email:3:14", 1: "ip:3:10,ip:11:18", 2: "card:5:24", 3: "phone:0:17", 4: ""}


def test_words_that_disclose_an_entity_are_taken_out(spark):
    # "zanzibarian" and "wrote" only ever stand near one made-up address, "fisher" does so in a third of its uses.
    own = [f"{w} wrote the zanzibarian fisher at ann@example.com for us" for w in ("alpha", "beta", "gamma", "delta")]
    others = [f"the other fisher went for the {w} for the day for us" for w in ("fish", "salt", "rope", "nets", "bait", "oars", "sail", "mast")]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, own + others)).collect()}
    assert rows[0] == "alpha  the  f* at <email> for us"
    assert [rows[i] for i in range(4, 12)] == [text.replace("fisher", "f*") for text in others]


def test_disclosing_words_are_taken_out_of_every_text(spark):
    # "zanzibarian" stands near one made-up address in 4 of 10 uses, else inside it, far from it or in a text without it.
    far = " it is so" * 20
    own = [f"{w} the Zanzibarian at zanzibarian@example.com" for w in ("alpha", "beta", "gamma", "delta")]
    texts = [own[0] + far + " zanzibarian", *own[1:], "a zanzibarian came by", *["the day it is"] * 20]
    docs = documents(spark, texts)
    rows = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert rows[0] == "alpha the Z* at <email>" + far + " z*" and rows[4] == "a z* came by" and rows[5] == texts[5]
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_text(found["spans"]).alias("s")).collect()}
    assert spans[4] == "hint:2:13" and spans[1] == "email:24:47,hint:9:20"


def test_repeated_windows_are_counted_as_words(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(0, 400))) + "\n" * draw.randrange(3) for _ in range(60)]
    texts += ["a b\na b\n \na b", "# a | b"]
    got = {r.doc_id: r for r in quality_rules.measure(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, places = text.split(), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        inside = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(inside))
    assert got[60].n_dup_lines == 2 and got[61].n_symbols == 2


def test_ablation_counts_what_one_rule_alone_removes(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures bigint")
    rows = {r.rule: (r.failed, r.only) for r in quality_rules.ablation(entries, 1).collect()}
    assert rows == {"few_words": (3, 2), "repeated_windows": (1, 0)}


def _groups(texts: list[str], size: int, threshold: int) -> list[int]:
    """Each text's smallest linked text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", text)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    low = list(range(len(texts)))
    linked = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= threshold * len(a | b)
    ]
    for _ in texts:
        for i, j in linked:
            low[i] = low[j] = min(low[i], low[j])
    return low


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        text = draw.choices(words, k=draw.choice([4, 60, 200]))
        for _ in range(draw.randrange(1, 5)):
            texts.append(" ".join(text))
            text = list(text)
            text[draw.randrange(len(text))] = "changed"
    texts += ["", " ", "one", "one"]
    expected = _groups(texts, 5, 80)
    docs = documents(spark, texts)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(expected))
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == sorted(set(expected))


def test_copies_far_from_all_others_of_their_bucket_are_linked(spark):
    # Made-up variants of one text: each is near one other variant and, by a small margin, near no further one.
    draw = random.Random(4)
    texts = []
    for i in range(200):
        text = [f"w{k}" for k in range(200)]
        for copy in range(2):
            for k in draw.sample(range(10, 190), 4):
                text[k] = f"new{i}_{copy}_{k}"
            texts.append(" ".join(text))
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(_groups(texts, 5, 80)))


def test_links_that_no_centre_has_are_found(spark, monkeypatch):
    # Made-up variants of one text, each near the one before it only; no text is drawn as a centre for the others.
    monkeypatch.setattr(near, "CENTRES", 0)
    monkeypatch.setattr(near, "candidate_pairs", lambda shared: shared.select(F.col("id").alias("a"), F.col("id").alias("b")).where("a < b"))
    texts = [" ".join(f"w{i}" if i >= 12 * k else f"v{i}" for i in range(200)) for k in range(8)]
    found = {r.doc_id: r.component_id for r in near.near_duplicates(documents(spark, texts)).collect()}
    assert found == dict.fromkeys(range(8), 0)


def test_fingerprints_add_up():
    a, b = "one line\nanother line", "third\nfourth line of text"
    whole, turned, part = (pack(*vectors(pa.array([t])))[0] for t in (f"{a}\n{b}", f"{b}\n{a}", a))
    assert whole == turned != part
    assert combine(part, b) == whole and combine(whole, b, -1) == part
    counts = [unpack(x)[1][None] for x in (whole, part)]
    assert likeness(counts[0], counts[0]) == 1 and 0.2 < likeness(*counts)[0] < 1


@pytest.mark.parametrize("turns", [1, 4])
def test_mix_meets_its_targets(spark, turns):
    draw = random.Random(2)
    sources = [draw.choice(["a", "b", "b", "b", "c", None]) for _ in range(600)]
    texts = ["w " * int(draw.paretovariate(1.2) * 5) for _ in sources]
    rows = mixing.sized(documents(spark, texts, sources)).select("doc_id", "source", "size", "draw")
    targets = mixing.source_targets(rows)
    plan = {r.source: (r.source_size, r.target) for r in targets.collect()}
    total = sum(len(t.split()) for t in texts)
    assert abs(sum(t for _, t in plan.values()) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * s for s, t in plan.values())
    counted = mixing.count_copies(rows, mixing.plan_mix(rows, targets, turns)).collect()
    taken: dict = defaultdict(int)
    for r in counted:
        taken[r.source] += r.size * r.copies
        assert r.copies <= 2
    for source, (size, target) in plan.items():
        room = max(r.size for r in counted if r.source == source) if turns == 1 else 20
        assert target - room <= taken[source] <= target + 1e-6


def test_pareto_draws_follow_the_inclusion_probability(spark):
    rows = mixing.sized(documents(spark, ["w"] * 4000, ["a"] * 1000 + ["b"] * 3000)).select("doc_id", "source", "size", "draw")
    targets = spark.createDataFrame([("a", 1000, 250.0), ("b", 3000, 4500.0)], "source string, source_size bigint, target double")
    copies = np.array([r.copies for r in mixing.count_copies(rows, mixing.plan_mix(rows, targets)).orderBy("doc_id").collect()])
    assert copies[:1000].sum() == 250 and copies[1000:].sum() == 4500
    assert set(copies[:1000]) == {0, 1} and set(copies[1000:]) == {1, 2}


def test_texts_that_share_a_long_passage_are_not_compared_with_each_other(spark):
    # Made-up texts: all share a passage of 300 words, some also have a near copy.
    draw = random.Random(12)
    passage = " ".join(f"p{i}" for i in range(300))
    texts = []
    for i in range(150):
        own = [f"o{draw.randrange(10**6)}" for _ in range(draw.choice([100, 200]))]
        texts.append(" ".join(own) + " " + passage)
        if i % 3 == 0:
            own[draw.randrange(100)] = "changed"
            texts.append(" ".join(own) + " " + passage)
    docs = documents(spark, texts)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(_groups(texts, 5, 80)))
    groups = spark.createDataFrame(list(found.items()), "doc_id bigint, own bigint")
    rare = rare_shingles(docs.select("doc_id", "text").join(groups, "doc_id"), 5, 80).collect()
    shared: dict = defaultdict(set)
    for r in rare:
        shared[r.shingle].add(r.id)
    assert {a for ids in shared.values() for a in ids} == set(range(200)) and max(map(len, shared.values())) == 2


def test_uneven_sizes_come_near_their_target(spark):
    # Made-up sizes: in this order, each turn that takes documents of any length stops after one word.
    sizes = [1, 100, 1, 99, 1, 98, 1, 97, *[1] * 40, 60]
    rows = [(i, "a", n, (i + 1) / 100) for i, n in enumerate(sizes)] + [(99, "b", 70, 0.5), (100, "b", 300, 0.6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, draw double")
    targets = spark.createDataFrame([("a", sum(sizes), 100.0), ("b", 370, 69.0)], "source string, source_size bigint, target double")
    taken: dict = defaultdict(int)
    for r in mixing.count_copies(docs, mixing.plan_mix(docs, targets)).collect():
        taken[r.source] += r.size * r.copies
    assert abs(taken["a"] - 100) <= 4 and taken["b"] == 70


def test_exact_merging_equals_repeated_search_for_the_best_pair():
    merges = [["a", "b"], ["b", "a"], ["a", "a"], ["ab", "ab"], ["aa", "b"], ["ab", "a"], ["b", "b"]]
    vocab = {t: i for i, t in enumerate(dict.fromkeys(["a", "b", *(x + y for x, y in merges)]))}
    table, draw, words = Merges(vocab, merges), random.Random(6), []
    for _ in range(300):
        word = draw.choices("ab", k=draw.randrange(1, 30))
        plain, word_before = list(word), tuple(word)
        while True:
            ranks = [(table.ranks[p], i) for i, p in enumerate(zip(plain, plain[1:])) if p in table.ranks]
            if not ranks:
                break
            i = min(ranks)[1]
            plain[i : i + 2] = [plain[i] + plain[i + 1]]
        assert table.merge(word) == plain
        words.append((word_before, plain))
    letters = np.array([vocab[t] for word, _ in words for t in word])
    tokens, sizes = table.merge_together(letters, np.array([len(word) for word, _ in words]))
    assert tokens.tolist() == [vocab[t] for _, plain in words for t in plain]
    assert sizes.tolist() == [len(plain) for _, plain in words]


def test_long_repetitive_texts_stay_alike():
    (exact, counts) = vectors(pa.array(["x" * 60_000, "x" * 59_000, "abba" * 500, "baab" * 500]))
    assert likeness(counts[:1], counts[1:2])[0] > 0.99
    # Thue-Morse texts of equal length collide in polynomial hashes modulo a power of two.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    pair, _ = vectors(pa.array(["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]))
    assert (pair[0] != pair[1]).all()


def test_many_matches_have_their_places(spark):
    text = " ".join(f"wörd{'x' * (i % 7)} {i}" for i in range(3000))
    docs = documents(spark, [text, "", "one", None])
    rows = docs.select("doc_id", personal_data.located(docs["text"], r"\p{L}{3,}+").alias("found")).collect()
    found = {r.doc_id: [(s.start, s.end, s.value) for s in r.found] for r in rows}
    assert found[0] == [(m.start(), m.end(), m.group()) for m in re.finditer(r"[^\W\d]{3,}", text)]
    assert found[1] == found[3] == [] and found[2] == [(0, 3, "one")]


def test_two_sightings_are_enough_for_a_rare_word(spark):
    # "zanzibarian" is only ever seen twice, both times beside the same made-up address.
    texts = ["alpha zanzibarian ann@example.com", "beta ann@example.com zanzibarian", *["alpha beta went"] * 9]
    rows = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert rows[0] == "alpha z* <email>" and rows[1] == "beta <email> z*"


def test_token_files_are_made_from_short_batches(spark, tmp_path):
    # A task's memory holds a batch of texts several times over, so it must not depend on the session's setting.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    documents(spark, ["one text", None]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.conf.set(setting, "10000")
    assert write_and_check_token_files(spark, str(tmp_path)).count() == 2
    assert int(spark.conf.get(setting)) == BATCH_ROWS
