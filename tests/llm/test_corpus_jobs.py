"""The jobs over a folder of tables, and the corpus pipeline, on a small corpus with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickstream.llm.byte_repeats import documents_without_repeated_bytes
from tickstream.llm.decontaminate import documents_quoting_benchmarks
from tickstream.llm.language import document_languages
from tickstream.llm.line_dedup import documents_without_common_lines
from tickstream.llm.near_dedup import near_duplicate_documents
from tickstream.llm.packing import packed_documents
from tickstream.llm.url_filter import page_verdicts
from tickstream.llm.vector_links import linked_embeddings
from tickstream.llm.word_repeats import documents_without_repeated_passages

WORDS = {
    "en": "the ship left harbour before dawn and its crew watched every light fade behind them while wind rose".split(),
    "de": "das schiff verließ vor sonnenaufgang den hafen und seine mannschaft sah jedes licht hinter sich verblassen".split(),
}
NOTICE = "Subscribe to our weekly letter"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: prose in two languages, junk, a common line, copies, a quoted item, odd rows."""
    dice = random.Random(21)

    def prose(lang, n=120):
        return " ".join(dice.choice(WORDS[lang]) + (str(dice.randrange(99)) if dice.random() < 0.1 else "") for _ in range(n)) + "."

    texts = {}
    for k in range(160):
        lang = "en" if k % 2 else "de"
        good = k % 5 > 1
        junk = " ".join(dice.choice(["$$$", "!!!", "CLICK", "99%", "#", "www"]) for _ in range(60))
        texts[k] = (prose(lang) + (f"\n{NOTICE}" if k % 3 == 0 else "") if good else junk, lang, int(good))
    item = " ".join(f"{dice.choice(WORDS['en'])}{k}" for k in range(30))
    texts[200] = (f"{prose('en')} {item} {prose('en')}", "en", 1)
    texts[201] = texts[3]
    texts[202] = (texts[3][0].replace("the", "a", 1), "en", 1)
    texts |= {300: (None, "en", None), 301: ("", None, None), 302: ("12 34", "en", None), 303: ("word " * 4000, "en", None)}
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(k, text, lang, "web", len(text or "")) for k, (text, lang, _) in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, good, 0) for k, (_, _, good) in texts.items() if good is not None], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None), (3, "")], "item_id long, text string"),
        "embeddings": ([(k, [float(k % 7), 1.0, 2.0]) for k in range(20)] + [(50, None)], "vec_id long, embedding array<float>"),
        "pages": ([(1, "http://a.org/x"), (2, "http://b.com/de/"), (3, None), (4, "http://c.net/q?a=1")], "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root, {k: text or "" for k, (text, *_) in texts.items()}, {k: v[1:] for k, v in texts.items()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_common_lines_and_repeats(spark, corpus):
    root, texts, _ = corpus
    lines = by_id(documents_without_common_lines(spark, root))
    for k, text in texts.items():
        kept = [line for line in text.split("\n") if line != NOTICE]
        total = text.count("\n") + 1
        assert tuple(lines[k])[:4] == (k, total, total - len(kept), sha("\n".join(kept)))
    size, seen, expected = 50, {}, {}
    for k, text in sorted(texts.items()):
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[at : at + size]), k) < k:
                gone[at : at + size] = [True] * size
        expected[k] = (k, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g)))
    assert {k: tuple(r)[:4] for k, r in by_id(documents_without_repeated_passages(spark, root)).items()} == expected
    strings = by_id(documents_without_repeated_bytes(spark, root))
    assert {k: r["n_bytes"] for k, r in strings.items()} == {k: len(t.encode()) for k, t in texts.items()}
    assert strings[201]["n_removed"] == strings[201]["n_bytes"] and strings[201]["kept_sha256"] == sha("")


def test_quotations_copies_and_vectors(spark, corpus):
    root, texts, _ = corpus
    assert [(r["doc_id"], r["item_id"]) for r in documents_quoting_benchmarks(spark, root).collect()] == [(200, 1)]
    groups = by_id(near_duplicate_documents(spark, root))
    assert set(groups) == set(texts)
    assert groups[3]["group_id"] == groups[201]["group_id"] == groups[202]["group_id"] != groups[6]["group_id"]
    links = by_id(linked_embeddings(spark, root), "vec_id")
    unit = {k: np.array([k % 7, 1.0, 2.0]) / np.linalg.norm([k % 7, 1.0, 2.0]) for k in range(20)}
    assert {k: links[k]["n_links"] for k in unit} == {k: sum(unit[k] @ unit[j] >= 0.9 for j in unit if j != k) for k in unit}
    assert tuple(links[50])[:4] == (50, 0, 50, True)


def test_packed_pieces_hold_the_tokenizers_ids(spark, corpus):
    root, texts, _ = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed_documents(spark, root).collect()
    sequences = {}
    for r in pieces:
        ids = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0][r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] <= 2048 and zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert {r["doc_id"] for r in pieces} == set(texts)


def test_pages_without_a_url(spark, corpus):
    verdicts = by_id(page_verdicts(spark, corpus[0]), "page_id")
    assert [(verdicts[k]["host"], verdicts[k]["rule"], verdicts[k]["verdict"]) for k in (1, 2)] == [("a.org", "org/", "allow"), ("b.com", "com/de/", "block")]
    assert tuple(verdicts[3])[1:4] == ("", "", None) and verdicts[3]["verdict"] in ("allow", "block")


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, corpus):
    root, _, facts = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Odd rows that any stage may meet: repeated rows, repeated ids, nulls and clashing names.
    odd = docs.union(docs.where("doc_id in (5, 300)")).union(docs.where("doc_id = 7").selectExpr("doc_id", "'other'", "lang", "source", "n_chars"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, root)
        assert kept.columns == docs.columns, name
        assert kept.count() <= odd.count()
        assert stage(spark, docs.limit(0), root).count() == 0
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    junk = {k for k, (_, good) in facts.items() if good == 0}
    assert not packed & junk and 200 not in packed
    assert len(packed & {3, 201, 202}) == 1
    clean = {k for k, (_, good) in facts.items() if good == 1} - {3, 200, 201, 202}
    assert len(packed & clean) > 0.95 * len(clean)
