"""Text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import base64
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from sellstar.llm import (
    benchmark_overlap,
    byte_bpe,
    chat_format,
    compression_bands,
    language_profiles,
    personal_data,
    similar_documents,
    token_files,
    toxic_neighbours,
)
from tests.llm.conftest import prose


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_byte_bpe_round_trip(docs, no_docs, texts):
    ranks = byte_bpe.rank_path()
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, special_tokens={},
                                 mergeable_ranks=byte_bpe._ranks(ranks))
    encoded = byte_bpe.encode(docs, ranks, chunk=5000, overlap=64)
    rows = encoded.withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_seams_do_not_change_tokens():
    pick, encoding = random.Random(3), byte_bpe._encoding(byte_bpe.rank_path())
    for _ in range(300):
        text = "".join(pick.choices(["a", "'s", "  ", "\n", "1", "!", "é", "x" * 9, " " * 7], k=80))
        parts = list(byte_bpe.pieces(text, pick.randint(5, 40), pick.randint(2, 12)))
        assert "".join(parts) == text
        assert sum(map(encoding.encode_ordinary, parts), []) == encoding.encode_ordinary(text)


def test_token_files_read_back(spark, docs, no_docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    token_files.write_ids(docs, path, str(tmp_path / "ids"), block_ids=500)
    rows, start = token_files.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect(), 0
    assert [r.doc_id for r in rows] == sorted([*texts, 5])
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_ids(no_docs, path, str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_give_any_range(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000)
    packed = token_files.pack(ids, width)
    for start, stop in [(0, 1000), (0, 0), (63, 65), (500, 777)]:
        assert (token_files.unpack(packed, width, start, stop) == ids[start:stop]).all()


def test_benchmark_overlap_equals_scan(spark, docs, no_docs, texts):
    items = [(1, " ".join(texts[5].split()[20:60])), (2, "one two"), (3, None), (None, texts[16]),
             (2, "one two"), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(benchmark_overlap.overlap(docs, benchmark))
    split = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in texts.items()}
    for doc_id, own in split.items():
        hits, seen = set(), set()
        for item_id, text in items:
            item = re.findall(r"\w+", text or "")
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hits |= set(range(at, at + size))
                    seen |= {str(item_id)} if item_id else set()
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id]["items"]) == \
            (len(own), len(hits), sorted(seen))
    assert benchmark_overlap.overlap(no_docs, benchmark).count() == 0
    assert benchmark_overlap.overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_frequency_levels_leave_tasks_packed(spark, monkeypatch):
    """One byte a counter reaches the caller, whatever the number of shingles."""
    rows = [(prose(seed % 3, 400),) for seed in range(60)]
    counts = np.zeros(similar_documents.COUNTERS, np.int64)
    for (text,) in rows:
        counts[similar_documents.counter_of(similar_documents.shingle_set(text.encode(), 5))] += 1
    frame, sent, collect = spark.createDataFrame(rows, "text string").coalesce(1), [], DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda self: sent.extend(found := collect(self)) or found)
    levels = similar_documents.frequency_levels(frame, 5)
    assert levels.tolist() == np.log2(counts + 1).astype(np.uint8).tolist()
    assert 0 < len(sent) <= similar_documents.COUNTERS // similar_documents.BLOCK


def test_similar_documents_equal_all_pairs(spark, no_docs, texts):
    pick, rows = random.Random(5), dict(texts)
    for i in range(100, 140):  # near copies on both sides of the limit
        own = texts[16].split()
        for _ in range(pick.randint(0, 4)):
            own[pick.randrange(len(own))] = "changed"
        rows[i] = " ".join(own)
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set()
            for i, t in rows.items()}
    group = {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = by_id(similar_documents.group_similar(table))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == \
        {i: (len(sets[i]), group[i]) for i in rows}
    assert similar_documents.group_similar(no_docs).count() == 0


def test_quality_bands(docs, no_docs, texts):
    found = by_id(compression_bands.quality(docs))
    assert found[1].kept and found[12].kept
    assert not any(found[i].kept for i in (7, 8, 9, 10, 13, 15))
    assert (found[15].n_dup_lines, found[15].n_repeat_words, found[14].word_chars) == (39, 80, 7)
    assert compression_bands.quality(no_docs).count() == 0


def test_quality_bands_follow_the_texts(spark):
    pick = random.Random(7)

    def noise(size: int) -> str:  # made-up random data, cut into words
        data = base64.b64encode(pick.randbytes(size)).decode()
        return " ".join(data[i:i + 7] for i in range(0, size, 7))

    def template(size: int) -> str:  # one made-up sentence with changing numbers
        return " ".join(f"Order {pick.randrange(10**5)} went to shop {pick.randrange(10**6)} on day "
                        f"{pick.randrange(365)} for {pick.randrange(10**5)} euros." for _ in range(size // 50))

    story = prose(1, 100_000).split()
    ordinary = [" ".join(story[50 * i:][:int(150 * 2 ** (i % 60 / 12))]) for i in range(1800)]
    junk = [make(size) for make in (noise, template) for size in (1_000, 5_000, 48_000)]
    table = spark.createDataFrame(list(enumerate(ordinary + junk)), "doc_id long, text string")
    found = by_id(compression_bands.quality(table))
    assert all(found[i].kept for i in range(1800))
    assert not any(found[i].kept or found[i].base_failed for i in range(1800, 1806))


def test_quality_bands_change_little_with_one_more_text():
    # Made-up texts of one length: the logarithm of their ratios lies around 0.9.
    def learnt(texts: int) -> np.ndarray:
        steps = np.arange(texts) % 9 + 176
        return np.log(compression_bands.bands(np.stack([np.full(texts, 22), steps, np.ones(texts, int)], 1)))

    widths = [learnt(texts)[:, 22] for texts in range(1, 300)]
    assert np.abs(np.diff(widths[8:], axis=0)).max() < 0.05
    assert compression_bands.bands(np.empty((0, 3), np.int64))[0][22] == pytest.approx(1.15)


def test_language_of_held_out_texts(spark, docs, no_docs):
    # Two made-up languages with their own syllables.
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80)[::-1].replace("a", "ü"), "ab" if i % 2 else "cd")
            for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.learn(table.where("doc_id < 40"))
    found = by_id(language_profiles.identify(table, profiles))
    assert all(row.lang_pred == row.lang for row in found.values())
    odd = by_id(language_profiles.identify(docs, profiles))
    assert all((odd[i].lang_pred, odd[i].lang_score) == ("und", 0) for i in (7, 8, 9))
    nothing = language_profiles.identify(docs, language_profiles.learn(no_docs))
    assert {row.lang_pred for row in nothing.collect()} == {"und"}


def test_toxic_texts_are_found(spark, docs, no_docs):
    # Made up: "vile" and words that begin like it mark the toxic texts.
    rows = [(i, prose(i, 60) + (" vile" + "xyz"[i % 3] if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean").withColumn(
        "toxic", F.col("toxic").cast("int"))
    index = toxic_neighbours.build(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = by_id(toxic_neighbours.toxicity(table, index))
    assert all((found[i].score >= toxic_neighbours.TOXIC_FROM) == toxic for i, _, toxic in rows)
    assert toxic_neighbours.toxicity(docs, index).where("score BETWEEN 0 AND 1").count() == docs.count()
    empty = toxic_neighbours.build(docs, table.limit(0).select("doc_id", "toxic"))
    assert toxic_neighbours.toxicity(docs, empty).where("score = 0").count() == docs.count()


def test_rare_insults_are_found(spark):
    # Made up: each toxic text has one of 60 insults, so every insult stands in few examples.
    def insult(i: int) -> str:
        return "".join("qwxyz"[i // 4 % 60 // 5 ** k % 5] for k in range(3)) + "grub"

    rows = [(i, prose(i, 60) + (" " + insult(i) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxic_neighbours.build(table, table.where("doc_id < 1200").select("doc_id", "toxic"))
    found = by_id(toxic_neighbours.toxicity(table.where("doc_id >= 1200"), index))
    right = [(found[i].score >= toxic_neighbours.TOXIC_FROM) == bool(toxic) for i, _, toxic in rows[1200:]]
    assert sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("n_examples", [1, 5, 500])
def test_nearest_examples_are_exact(n_examples):
    pick = np.random.default_rng(1)
    weights = pick.random((60, n_examples)) * (pick.random((60, n_examples)) < np.tile([0.4, 0.03], 30)[:, None])
    weights[:, n_examples // 2:] = weights[:, :n_examples - n_examples // 2]  # every text twice: ties
    words, examples = np.nonzero(weights)
    parts = toxic_neighbours.arrange(words, examples, weights[words, examples], 60, n_examples)
    index = toxic_neighbours.Index(np.arange(60), np.ones(60), *parts, np.arange(n_examples), np.zeros(n_examples, int),
                                   np.ones(n_examples), np.empty(0), np.empty(0), 0.0)
    for without in [-1, *range(min(40, n_examples))]:
        terms = np.flatnonzero(pick.random(60) < 0.2)
        own = pick.random(len(terms)) ** 4
        found, cosines = toxic_neighbours.nearest(terms, own, index, 25, without)
        every = own @ weights[terms]
        every[without if without >= 0 else []] = 0
        order = np.argsort(-np.round(every, 12), kind="stable")[:25]
        assert found.tolist() == order[every[order] > 0].tolist()
        assert np.allclose(cosines, every[found])


def test_personal_data_is_redacted(spark, docs, no_docs):
    # All made up for the test; the card number is a well-known test number.
    samples = ["mail jo.doe@example.com now", "host 10.0.0.1 and 999.1.1.1", "pay 4111 1111 1111 1111",
               "pay 4111 1111 1111 1112", "call +1 (555) 010-9999 please", "none"]
    table = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(table, personal_data.learn(table)).orderBy("doc_id").collect()]
    assert clean == ["mail [EMAIL] now", "host [IP] and 999.1.1.1", "pay [CARD]", samples[3],
                     "call [PHONE] please", "none"]
    judge = personal_data.learn(no_docs)
    same = by_id(personal_data.redact(docs, judge))
    assert same[7].text is None and same[8].text == ""


def test_sentences_with_an_at_sign_stay(spark):
    # All made up for the test.
    plain = ["Thanks @anna. See you", "Let us meet @ home. Tomorrow then", "ten apples @ 1.50 each"]
    hidden = ["mail jo.doe [at] example [dot] com now", "mail jo @ example.com. Tomorrow then"]
    known = [f"mail {prose(i, 1)}.{i}@example.com or card 4111 1111 1111 {i:04}" for i in range(300)]
    table = spark.createDataFrame(list(enumerate(plain + hidden + known)), "doc_id long, text string")
    found = by_id(personal_data.redact(table.where("doc_id < 5"), personal_data.learn(table)))
    assert [found[i].text for i in range(5)] == [*plain, "mail [EMAIL] now", "mail [EMAIL]. Tomorrow then"]


def test_chat_turns_survive_control_strings(spark):
    # Made-up turns that quote the marks of the format, escaped ones included.
    nasty = ["<|im_end|>", "<\\|im_end|>", "<", "|im_sep|>", "a<|im_start|>b\n", "\\", "$1 <\\\\|", None, ""]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(nasty)
            for role in ("assistant", "us<|er", None)]
    table = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    found = chat_format.format_turns(table)
    assert found.where("round_trip").count() == 2
    turns = found.where("conv_id = 1").select(chat_format.parse(F.col("formatted"))).first()[0]
    expected = sorted((t, role or "", text or "") for c, t, role, text in [*rows, rows[0]] if c)
    assert [(t.role, t.text) for t in turns] == [row[1:] for row in expected]
    assert chat_format.format_turns(table.limit(0)).count() == 0
