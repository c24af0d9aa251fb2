"""The text operators against brute-force versions on small, awkward tables."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickstream.llm.byte_repeats import ByteCutter, drop_repeated_bytes, suffix_array
from tickstream.llm.components import components
from tickstream.llm.decontaminate import CELLS, ItemIndex, drop_contaminated, quoted_items
from tickstream.llm.frames import written
from tickstream.llm.line_dedup import drop_common_lines
from tickstream.llm.near_dedup import aligned, drop_near_duplicates, near_duplicate_groups
from tickstream.llm.packing import ChunkEncoder, pack_documents, plan_sequences
from tickstream.llm.repeats import compare_bucket
from tickstream.llm.url_filter import judge_urls
from tickstream.llm.vector_links import CoverTree, link_vectors
from tickstream.llm.word_repeats import drop_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def repetitive_documents(seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up texts over a tiny alphabet, cut from a few shared strings, with odd rows."""
    dice = random.Random(seed)
    pool = ["".join(dice.choice("ab \n") for _ in range(300)) for _ in range(4)]
    docs = []
    for i in range(80):
        parts = []
        for _ in range(dice.randint(0, 5)):
            start = dice.randint(0, 200)
            parts.append(dice.choice(pool)[start : start + dice.randint(5, 160)])
            parts.append("".join(dice.choice("abé ") for _ in range(dice.randint(0, 9))))
        docs.append((i * 37 % 80, "".join(parts) if i % 11 else None))
    return [*docs, (900, "a" * 400), (901, "a" * 300 + "b"), (902, "a " * 90), (903, "a " * 70 + "b"), (904, ""), (905, "a " * 90)]


def first_seen(sequences, size):
    seen = {}
    for doc, sequence in sorted(sequences, key=lambda row: row[0]):
        for k in range(len(sequence) - size + 1):
            seen.setdefault(tuple(sequence[k : k + size]), doc)
    return seen


def marked(doc, sequence, seen, size):
    gone = [False] * len(sequence)
    for k in range(len(sequence) - size + 1):
        if seen[tuple(sequence[k : k + size])] < doc:
            gone[k : k + size] = [True] * size
    return gone


@pytest.fixture(scope="module")
def repetitive(spark):
    rows = repetitive_documents()
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


def test_suffix_array_sorts_all_suffixes():
    dice = random.Random(2)
    for length in [*range(30), 500]:
        for letters in (1, 2, 6):
            text = [dice.randint(1, letters) for _ in range(length)]
            assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(length), key=lambda i: text[i:])


def test_suffix_array_sorts_numbers_too_wide_to_pack():
    dice = random.Random(3)
    text = [dice.choice([1, 5, 1 << 40, (1 << 40) + 1]) for _ in range(300)]
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(300), key=lambda i: text[i:])


def test_open_runs_are_compared_a_limited_amount_at_a_time():
    sizes = []

    class Cutter(ByteCutter):
        def earliest(self, symbols, starts, docs):
            sizes.append(len(symbols))
            return super().earliest(symbols, starts, docs)

    # Made-up runs: 40 prints, each with one string in documents 1 and 2 and another one in document 3.
    dice = np.random.default_rng(4)
    strings = dice.integers(97, 123, (40, 2, 60), np.uint8)
    prints = np.repeat(dice.permutation(40), 3).astype(np.uint64)
    runs = {
        "docs": np.tile([1, 2, 3], 40),
        "starts": np.zeros(120, np.int32),
        "lengths": np.full(120, 11, np.int32),
        "prints": prints,
        "symbols": strings[:, [0, 0, 1]],
    }
    bucket = pa.table({name: [values.tobytes()] for name, values in runs.items()})
    for group_symbols, most in ((1000, 1000 + 3 * 60), (1 << 20, 120 * 60)):
        sizes.clear()
        found = compare_bucket(Cutter(), group_symbols)(bucket)
        assert found.column("doc_id").to_pylist() == [2]
        assert len(found.column("starts")[0].as_py()) == 4 * 40 * 11
        assert sum(sizes) == 120 * 60 and max(sizes) <= most


@pytest.mark.parametrize("most_variants", [1000, 2])
def test_repeated_bytes_match_brute_force(repetitive, most_variants):
    rows, df = repetitive
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = first_seen(texts, 50)
    got = {r["doc_id"]: r for r in drop_repeated_bytes(df, most_variants=most_variants).collect()}
    assert len(got) == len(rows)
    for doc, text in texts:
        gone = marked(doc, text, seen, 50)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[doc]["n_bytes"], got[doc]["n_removed"], got[doc]["n_spans"]) == (len(text), sum(gone), spans)
        assert bytes(got[doc]["kept"]) == bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("most_variants", [1000, 2])
def test_repeated_passages_match_brute_force(repetitive, most_variants):
    rows, df = repetitive
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    seen = first_seen(texts, 20)
    got = {r["doc_id"]: r for r in drop_repeated_passages(df, size=20, most_variants=most_variants).collect()}
    for doc, words in texts:
        gone = marked(doc, words, seen, 20)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(words), sum(gone))
        assert got[doc]["kept"] == " ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("most_variants", [1000, 1])
def test_a_repeat_that_stands_twice_in_a_document_goes_twice(spark, most_variants):
    # Made-up words: a notice known from document 1, twice in document 2 between the same words.
    dice = random.Random(15)
    words = lambda n: [f"w{dice.randrange(10**6)}" for _ in range(n)]
    notice, before, after = words(40), words(30), words(30)
    framed = before + notice + after
    texts = {1: words(30) + notice + words(30), 2: words(9) + framed + words(9) + framed + words(9)}
    df = spark.createDataFrame([(doc, " ".join(t)) for doc, t in texts.items()], "doc_id long, text string")
    rows = [(doc, " ".join(t).encode()) for doc, t in texts.items()]
    for operator, size, sequences in ((drop_repeated_bytes, 50, rows), (drop_repeated_passages, 20, list(texts.items()))):
        seen = first_seen(sequences, size)
        got = {r["doc_id"]: r["n_removed"] for r in operator(df, size=size, most_variants=most_variants).collect()}
        assert got == {doc: sum(marked(doc, s, seen, size)) for doc, s in sequences}
        assert got[2] >= 2 * len(notice)


def test_repeats_with_repeated_ids(spark):
    dice = random.Random(4)
    passage, long, short = (" ".join(str(dice.randrange(10**6)) for _ in range(n)) for n in (80, 300, 5))
    docs = [(1, f"{long} {passage}"), (1, short), (1, short), (2, f"{short} {passage}"), (2, passage), (None, passage), (3, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    words = Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in drop_repeated_passages(frame).collect())
    assert words == {(1, 380, 0): 1, (1, 5, 0): 2, (2, 85, 80): 1, (2, 80, 80): 1, (None, 80, 0): 1, (3, 0, 0): 1}
    found = Counter((r["doc_id"], r["n_removed"] > 0) for r in drop_repeated_bytes(frame).collect())
    assert found == {(1, False): 3, (2, True): 2, (None, False): 1, (3, False): 1}


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_match_brute_force(spark, keep_first):
    dice = random.Random(3)
    lines = [" Menu ", "menu", "MENU\t", "", "  ", "É", "é", *(f"line {k}" for k in range(40))]
    rows = [(i, "\n".join(dice.choice(lines) for _ in range(dice.randint(0, 12))) if i % 9 else None, i) for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_LINES int").repartition(7)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    found = Counter(k for _, t, _ in rows for k in {key(line) for line in (t or "").split("\n")})
    seen = set()
    got = {r["doc_id"]: r for r in drop_common_lines(df, min_documents=20, keep_first=keep_first).collect()}
    for doc, text, extra in rows:
        kept = []
        for line in (text or "").split("\n"):
            common = key(line) and found[key(line)] >= 20
            if not common or keep_first and key(line) not in seen:
                kept.append(line)
            seen.add(key(line))
        assert (got[doc]["text"] or "") == "\n".join(kept)
        assert (got[doc]["text"] is None) == (text is None) or not text
        assert got[doc]["N_LINES"] == extra
        assert got[doc]["n_lines_"] - got[doc]["n_dropped"] == (len(kept) if kept else 0)


def test_near_duplicates_are_grouped_and_clean_documents_stay(spark):
    dice = random.Random(4)
    words = [f"w{k}" for k in range(4000)]
    rows, expected = [], {}
    for base in range(20):
        text = [dice.choice(words) for _ in range(dice.choice([40, 200, 900]))]
        for copy in range(6):
            doc = base * 10 + copy
            edited = list(text)
            if copy > 1:
                edited[dice.randrange(len(edited))] = "edited"
            rows.append((doc, " ".join(edited), "x"))
            expected[doc] = base * 10
    rows += [(900, None, None), (901, "", None), (902, " \n", None), (903, "one two", None), (904, "one  two", None), (None, "one two", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    # One edit in 40 words leaves 31 of 41 shingles in common, below the similarity.
    long = {d for d, t, _ in rows if t and len(t.split()) > 100}
    assert {d: got[d] for d in long} == {d: expected[d] for d in long}
    assert got[903] == got[904] == 903 and 900 not in got and 901 not in got
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {900, 901, 902, 903, None} <= {r["doc_id"] for r in kept.collect()}


def test_many_edited_copies_link_like_all_pairs(spark):
    dice = random.Random(14)
    original = [f"w{k}" for k in range(150)]
    texts = {0: list(original)}
    for doc in range(1, 120):
        texts[doc] = list(original)
        for place in dice.sample(range(150), dice.randint(1, 7)):
            texts[doc][place] = f"edit{dice.randrange(3)}"
    shingles = {doc: {tuple(t[k : k + 5]) for k in range(146)} for doc, t in texts.items()}
    group = {doc: doc for doc in texts}
    for a in texts:
        for b in range(a):
            # Edited words keep the order, so the shared shingles are the longest chain.
            if group[a] != group[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted([group[a], group[b]])
                group = {doc: low if g == high else g for doc, g in group.items()}
    assert 10 < len(set(group.values())) < 110
    df = spark.createDataFrame([(doc, " ".join(t)) for doc, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()} == group


def test_pairs_of_exactly_the_similarity_are_accepted():
    for total in range(9, 2000, 9):
        shared = total * 4 // 9
        for chain, accepted in ((shared, True), (shared - 1, False)):
            extra = total - 2 * chain
            x = np.arange(chain + extra // 2, dtype=np.uint32)
            y = np.concatenate([np.arange(10**6, 10**6 + extra - extra // 2), np.arange(chain)]).astype(np.uint32)
            assert aligned(x, y, 0.8) == accepted


def test_short_texts_meet_their_near_duplicates(spark):
    dice = random.Random(17)
    rows, expected = [], {}
    # A text of n words has n - 4 shingles; one word more at an end adds one.
    for k in range(1200):
        text = [f"w{dice.randrange(10**6)}" for _ in range(8 + k % 6)]
        longer = [*text, "more"] if k % 4 < 2 else ["more", *text]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(longer))]
        expected |= {2 * k: 2 * k, 2 * k + 1: 2 * k}
    # Three of four shingles are too few.
    rows += [(9000, "a b c d e f g"), (9001, "a b c d e f g h"), (9002, "one"), (9003, "two")]
    expected |= {k: k for k in range(9000, 9004)}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()} == expected


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (300, 299), (299, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 299: 299, 300: 299}


def test_edited_quotations_are_found(spark):
    dice = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    text = lambda n: [dice.choice(words) for _ in range(n)]
    items = [(k, text(dice.choice([4, 18, 50]))) for k in range(40)] + [(99, [])]
    docs = []
    for k, item in items[:40]:
        edited = list(item)
        for _ in range(len(item) // 5):
            place = dice.randrange(len(edited))
            edited[place : place + dice.randint(0, 1)] = dice.choice([[], ["new"]])
        docs.append((k, " ".join(text(60)) + " — " + " ".join(edited).upper() + "! " + " ".join(text(60))))
    docs += [(500 + k, " ".join(text(100))) for k in range(40)] + [(600, None), (601, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in items] + [(None, None)], "item_id long, text string")
    hits = {(r["doc_id"], r["item_id"]) for r in quoted_items(df, bench).collect()}
    assert hits == {(k, k) for k in range(40)}
    assert {r["doc_id"] for r in drop_contaminated(df, bench).collect()} == {d for d, _ in docs} - set(range(40))


def test_quotations_cut_at_the_front_are_found_at_the_start_of_a_text(spark):
    dice = random.Random(16)
    text = lambda n: [f"w{dice.randrange(3000)}" for _ in range(n)]
    items = [text((10, 20, 50)[k % 3]) for k in range(90)]
    # From one word to a fifth of the item is missing.
    docs = [(k, " ".join(item[1 + k % (len(item) // 5) :] + text(60))) for k, item in enumerate(items)]
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = quoted_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(90)}


def edited_by_hand(item, words):
    """Fewest word edits between ``item`` and any run of ``words``."""
    row = [0] * (len(words) + 1)
    for word in item:
        new = [row[0] + 1]
        for k, other in enumerate(words):
            new.append(min(row[k] + (word != other), row[k + 1] + 1, new[k] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("block_bytes", [4 << 20, 2_000])
def test_quotations_match_the_edit_distance_of_every_pair(spark, block_bytes):
    dice = random.Random(12)
    items = [[f"w{dice.randrange(400)}" for _ in range(n)] for n in (5, 12, 20, 20, 60, 700)]
    docs = []
    for k in range(60):
        words = list(items[k % len(items)])
        for _ in range(dice.randint(0, len(words) // 4)):
            at = dice.randrange(len(words))
            words[at : at + dice.randint(0, 1)] = [f"w{dice.randrange(400)}"] * dice.randint(0, 1)
        docs.append([f"x{dice.randrange(99)}" for _ in range(dice.randint(0, 9))] + words)
    expected = {}
    for d, words in enumerate(docs):
        for i, item in enumerate(items):
            edits = edited_by_hand(item, words)
            if edits <= int(0.2 * len(item) + 1e-9):
                expected[d, i] = edits
    frame = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(docs)] + [(99, None), (98, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(9, None), (8, "!")], "item_id long, text string")
    found = quoted_items(frame, bench, block_bytes=block_bytes).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == expected and len(found) == len(expected)


def test_one_long_item_takes_little_memory():
    texts = [" ".join(f"w{k}x{n}" for n in range(20)) for k in range(500)] + [" ".join(f"v{n}" for n in range(3000))]
    index = ItemIndex(list(range(len(texts))), texts)
    assert sum(v.nbytes for v in (index.samples, index.words)) < 3 << 20
    assert all(len(part) * 2 * index.sizes[part].max() <= CELLS for part in index.parts(np.arange(len(texts))))


def test_vectors_link_exactly(spark):
    dice = np.random.default_rng(6)
    centres = dice.normal(size=(5, 12))
    rows = [(k, (centres[k % 5] + dice.normal(size=12) * [0.02, 0.2, 0.3, 0.4, 0.6][k % 5]).tolist()) for k in range(300)]
    rows += [(500 + k, [1.0] * 12) for k in range(9)]
    odd = [(600, None), (601, []), (602, [0.0] * 12), (603, [1.0, None]), (604, [float("nan")] * 12), (605, [1.0] * 3)]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _ in rows])
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(near, group, 10**6).min(1))
    expected = {int(i): (int(n), int(g)) for i, n, g in zip(ids, near.sum(1), group)} | {i: (0, i) for i, _ in odd}
    got = link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def clustered_vectors(clusters: int, each: int) -> np.ndarray:
    dice = np.random.default_rng(8)
    rows = np.repeat(dice.normal(size=(clusters, 32)), each, axis=0) + dice.normal(size=(clusters * each, 32)) * 0.15
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_tree_leaves_few_comparisons_between_many_clusters():
    rows = clustered_vectors(300, 12)
    tree = CoverTree.over(rows[::2]).cut(rows[1::2], 0.45, 1_000_000)
    assert len(tree.levels[-1]) >= 300
    assert tree.work(rows, 0.45, 1_000_000) < 1_000_000**2 / 100
    # Vectors that all lie far apart can't be told apart by any bound.
    spread = clustered_vectors(2000, 1)
    assert len(CoverTree.over(spread[::2]).cut(spread[1::2], 0.45, 1_000_000).levels) == 1


def test_links_between_many_clusters_are_exact(spark):
    rows = clustered_vectors(200, 6)
    near = rows @ rows.T >= 0.97
    np.fill_diagonal(near, False)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in link_vectors(vectors, cosine=0.97).collect()}
    assert got == dict(enumerate(near.sum(1).tolist()))


def test_chunks_encode_like_whole_texts():
    encoder = ChunkEncoder(TOKENIZER)
    texts = ["a  b", "  x", "x ", " hi  there 　 x  y", "'s don't 've  'll", "a\n b \n\nc", "<|endoftext|> a", None, "", "日本 語  y  \t z", "a ​ b", "q Ġx"]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        for k, text in enumerate(texts):
            assert ids[bounds[k] : bounds[k + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    dice = random.Random(7)
    docs = [(k, " ".join(dice.choice(["alpha", "beta", "gamma"]) for _ in range(int(dice.expovariate(1 / 60))))) for k in range(400)] + [(900, None)]
    encoder = ChunkEncoder(TOKENIZER)
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), TOKENIZER, capacity=128).toPandas()
    for doc, text in docs:
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = rows[rows.doc_id == doc].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length.iloc[1:] == 128).all()
        assert mine.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(mine.start, mine.length)]
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 128
    assert rows.sequence_id.nunique() <= 1.03 * rows.length.sum() / 128 + 1


def test_plans_place_every_piece_once():
    for counts in ([0] * 65, [0, 5] + [0] * 63, [0] * 64 + [3], [0, *np.random.default_rng(8).integers(0, 50, 64)]):
        counts = np.array(counts)
        placed = np.zeros(65, int)
        for length, rank, count, _, _ in sorted(plan_sequences(counts, 64, groups=8)):
            assert rank == placed[length]
            placed[length] += count
        assert placed.tolist() == counts.tolist()


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.example.org/es/1", "http://A.EXAMPLE.org/en/12", "https://x.org/en/2", "http://y.com/de/3", "http://y.com/fr/?q=://z", "http://net.net/a", "no scheme", None, ""]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, None, None, None]
    assert [r["verdict"] for r in got][:5] == ["block", "block", "allow", "block", "allow"]
    assert {r["verdict"] for r in got} == {"allow", "block"}
    assert (got[1]["host"], got[1]["path"], got[7]["host"], got[7]["path"]) == ("a.example.org", "/en/12", "", "")


def test_shuffle_files_behind_a_written_table_are_freed(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = blocks.getAllFiles().size()
    table = written(spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while blocks.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert blocks.getAllFiles().size() <= before
    assert table.count() == 10
