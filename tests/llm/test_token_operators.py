"""Encoding, alignment and fill-in-middle against plain versions on small, awkward tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored_text
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.near_dedup import near_duplicate_groups
from tickstream.llm.packing import ChunkEncoder
from tickstream.llm.rank_bpe import PATTERN, RankEncoder, decode_ids, encode_texts, encoded_documents, read_ranks
from tickstream.llm.textarrays import running, window_hashes
from tickstream.llm.token_alignment import align_tokens, aligned_documents, merge_ends, rate_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


def awkward_texts(seed: int = 3) -> list[str | None]:
    """Made-up texts with odd spacing, several scripts, special tokens and marks as plain text."""
    dice = random.Random(seed)
    bits = ["the", " the", " cat", "ing", " ", "  ", "\n", "\t ", "'s", "!?", "12", "é", "中文", " ", "\x1f", "<P", ">", "a" * 9]
    texts = ["".join(dice.choice(bits) for _ in range(dice.randint(0, 60))) for _ in range(120)]
    odd = [None, "", " ", "  a ", "a▁b", "<|endoftext|> x", "a <S> b", "x" * 5000, "word " * 3000, "ﬁ é", "\U0001f600\U0001f600", "the cat", "the cat"]
    return texts + odd


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "extra") for i, text in enumerate(awkward_texts())]
    # A repeated row, a null id, and columns named like those of the results.
    rows += [rows[5], (None, "the cat", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").withColumn("groups", F.lit(1)).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def alternating(rounds: int) -> tuple[str, str]:
    """Two different texts over ab and ba in which sums of powers modulo 2**64 cancel."""
    a, b = "a", "b"
    for _ in range(rounds):
        a, b = a + b, b + a
    return a, b


@pytest.mark.parametrize("rounds", [10, 14, 17])
def test_regular_patterns_have_different_hashes(rounds):
    texts = alternating(rounds)
    hashes = set()
    for text in texts:
        data = np.frombuffer(b"xyz" + text.encode(), np.uint8)
        hashes.add(int(window_hashes(running(data), np.array([3]), np.array([len(data)]))[0]))
        # A window's hash does not depend on where it stands.
        alone = np.frombuffer(text.encode(), np.uint8)
        assert int(window_hashes(running(alone), np.array([0]), np.array([len(alone)]))[0]) in hashes
    assert len(hashes) == 2


def test_regular_patterns_stay_apart_in_lines_groups_and_tokens(spark):
    a, b = alternating(10)
    lines = spark.createDataFrame([(i, f"{a}\nown {i}") for i in range(9)] + [(9, b)], "doc_id long, text string")
    assert {r["n_dropped"] for r in drop_common_lines(lines, min_documents=10).collect()} == {0}
    words = [" ".join({"a": "sun", "b": "moon"}[c] for c in text) for text in (a, b)]
    groups = near_duplicate_groups(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string"))
    assert len({r[groups.columns[-1]] for r in groups.collect()}) == 2
    encoder = ChunkEncoder(BYTE_LEVEL)
    ids, bounds = encoder.encode(pa.array([a, b]))
    assert [ids[bounds[k] : bounds[k + 1]].tolist() for k in (0, 1)] == [encoder.tokenizer.encode(t).ids for t in (a, b)]


def test_ids_equal_those_of_the_published_library(spark, documents):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    got = decode_ids(encode_texts(documents, RANKS), RANKS).collect()
    texts = documents.select("doc_id", "text").collect()
    expected = Counter((r["doc_id"], tuple(library.encode_ordinary(r["text"] or "")), (r["text"] or "").encode()) for r in texts)
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["bytes"])) for r in got) == expected


def test_long_matches_merge_like_short_ones():
    encoder = RankEncoder(RANKS)
    dice = random.Random(5)
    matches = ["".join(dice.choice("abcéth") for _ in range(dice.randint(2, 400))).encode() for _ in range(200)]
    for match, ids in zip(matches, encoder.merge(matches)):
        if match not in encoder.ranks:
            assert encoder._merge_one(match).tolist() == ids.tolist()


def linked_by_hand(a, b):
    """Links of two lists of token ends, token by token."""
    links, starts_b = [], [0, *b[:-1]]
    for i, (start, end) in enumerate(zip([0, *a[:-1]], a)):
        links += [(i, j, end == b[j]) for j in range(len(b)) if starts_b[j] < end and b[j] > start]
    return links


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_merged_ends_link_every_overlap(work):
    dice = random.Random(work)
    for _ in range(40):
        last = dice.randint(1, 60)
        a, b = (sorted({*dice.sample(range(1, last + 1), dice.randint(0, last - 1)), last}) for _ in range(2))
        got = list(zip(*(column.tolist() for column in merge_ends(np.array(a), np.array(b), work))))
        assert got == linked_by_hand(a, b)
    assert [len(column) for column in merge_ends(np.empty(0, np.int64), np.empty(0, np.int64), work)] == [0, 0, 0]


def aligned_by_hand(texts):
    """For each text its A and B ids, groups and links, from the tokenizers' own calls."""
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    out = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        b = model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        links = linked_by_hand(*ends)
        groups, i, j = [], 0, 0
        for at_a, at_b, together in links:
            if together:
                groups.append(f"{','.join(map(str, a.ids[i : at_a + 1]))}|{','.join(map(str, b[j : at_b + 1]))}")
                i, j = at_a + 1, at_b + 1
        out.append((a.ids, b, groups, [(a.ids[p], b[q]) for p, q, _ in links]))
    return out


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_alignment_matches_a_plain_version(spark, documents, broadcast_pairs):
    rows = documents.where("text is null or length(text) < 2000").select("doc_id", "text", "ids")
    texts = rows.collect()
    by_hand = aligned_by_hand([r["text"] for r in texts])
    documents_with = Counter(pair for *_, links in by_hand for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in documents_with.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (r["doc_id"], len(a), len(b), len(groups), len(links), sum(documents_with[p] == highest[p[0]] for p in links), sum(documents_with[p] for p in links), ";".join(groups))
        for r, (a, b, groups, links) in zip(texts, by_hand)
    )
    got = rate_links(align_tokens(rows, BYTE_LEVEL, PIECES), broadcast_pairs)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r) for r in got.select(columns).collect()) == expected


def rearranged_by_hand(doc_id, text, seed=42):
    text = text or ""
    units = re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_a_plain_version_and_come_back(spark, documents):
    texts = documents.select("doc_id", "text").collect()
    out = fill_in_middle(documents).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in out) == Counter(rearranged_by_hand(*r) for r in texts)
    assert Counter((r["doc_id"], r["restored"]) for r in out) == Counter((r["doc_id"], r["text"] or "") for r in texts)
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}


def test_jobs_over_a_table_return_digests(spark, tmp_path):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    texts = [None, "", "the cat sat", "the  dog\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    encoded = {r["doc_id"]: r for r in encoded_documents(spark, str(tmp_path)).collect()}
    aligned = {r["doc_id"]: r for r in aligned_documents(spark, str(tmp_path)).collect()}
    rearranged = {r["doc_id"]: r for r in rearranged_documents(spark, str(tmp_path)).collect()}
    for doc_id, (text, (a, b, groups, links)) in enumerate(zip(texts, aligned_by_hand(texts))):
        ids = library.encode_ordinary(text or "")
        assert tuple(encoded[doc_id]) == (doc_id, len(ids), sha(",".join(map(str, ids))), sha(text or ""))
        assert tuple(aligned[doc_id])[:5] == (doc_id, len(a), len(b), len(groups), len(links))
        assert aligned[doc_id]["groups_sha256"] == (sha(";".join(groups)) if groups else "")
        *row, output = rearranged_by_hand(doc_id, text)
        assert tuple(rearranged[doc_id]) == (*row, sha(output), sha(text or ""))


def test_empty_tables_have_no_rows(spark, documents):
    none = documents.limit(0)
    assert decode_ids(encode_texts(none, RANKS), RANKS).count() == 0
    assert rate_links(align_tokens(none, BYTE_LEVEL, PIECES)).count() == 0
    assert fill_in_middle(none).count() == 0
