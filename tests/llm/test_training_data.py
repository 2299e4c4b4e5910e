"""Training-data operators on small tables built here, against plain restatements of their results.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardlens.llm import (boilerplate, chunks, language_model, near_duplicates, packing, quality_rules, repeated_passages,
                           sentence_pieces, token_files, url_filter, vector_search)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile("[^\x20\x09-\x0D]+")
# columns that operators add themselves, and one that they do not know
SCHEMA = "doc_id long, text string, lang string, source string, kept string, ids string, starts string, row int, n long"


def corpus(seed=5):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = prose(200), prose(45)
    near = base.split()
    near[100] = "Changed"
    texts = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += [base, base, " ".join(near), base.upper(), f"{prose(60)}\n{passage} {prose(30)}", f"{passage}\t{prose(80)}",
              "la " * 120, "", None, "   ", "one", "one two", prose(9000), "naïve　café\x00 <|endoftext|>  x\r\n\n y ▁z ",
              prose(34), texts[3]]
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), "k", "i", "s", 1, 2)
            for i, text in enumerate(texts)]
    return [*rows, rows[7]]  # one row twice


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(texts):
    """Size of each text's set and the smallest id that links reach."""
    sets = {i: shingle_set(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    links = [(i, j) for i, x in sets.items() for j, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_match_all_pairs(docs, empty, rows):
    want = groups_by_all_pairs({r[0]: r[1] for r in rows})
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == want
    left = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert left == {i for i, _, group in want if group == i}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_texts_around_one_passage_are_compared_exactly(spark, monkeypatch):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(300)]
    texts = {i: " ".join(passage + [f"w{i // 2}x{j}" for j in range(rng.randint(34, 60))] + [f"y{i}"] * rng.randint(0, 9))
             for i in range(60)}  # close to the threshold on both sides, so that most groups do not include each other
    want = groups_by_all_pairs(texts)
    assert 5 < len({group for _, _, group in want}) < 55
    for name, value in (("BLOCK", 16), ("COLUMNS", 64)):
        monkeypatch.setattr(near_duplicates, name, value)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_windows_match_a_count_of_all(docs, empty, rows):
    windows = Counter(tuple(w[i:i + 35]) for r in rows for w in [WORD.findall(r[1] or "")] for i in range(len(w) - 34))
    for r in repeated_passages.drop_repeated_passages(docs).collect():
        words = WORD.findall(rows[r.doc_id][1] or "")
        covered = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert WORD.findall(r.text or "") == [w for i, w in enumerate(words) if i not in covered]
        assert r.words_removed == len(covered)
        assert covered or r.text == rows[r.doc_id][1]
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def ids_of(name, text, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_pieces_hold_every_id_once(docs, empty, rows):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs.where("row = 1").dropDuplicates(["doc_id"]).coalesce(1), path, 1, 256).collect()
    texts, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        texts.setdefault(p.doc_id, []).append((p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in texts.items()} == {
        r[0]: ids_of("word_bpe_49k.json", r[1], 1) for r in rows}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [0, *ends[:-1]] == [at for at, _ in sorted(parts)] and ends[-1] <= 256
    assert sum(p.length for p in pieces) > 0.97 * 256 * len(sequences)
    assert packing.pack_documents(empty, path, 1).count() == 0


def test_packing_cuts_few_documents():
    rng = random.Random(1)
    lengths = [rng.randint(1, 3000) for _ in range(2000)]
    windows = list(packing.pack(enumerate(lengths), 2048))
    found = {}
    for window in windows:
        assert sum(length for _, _, length in window) <= 2048
        for doc, start, length in window:
            found.setdefault(doc, []).append((start, start + length))
    for doc, length in enumerate(lengths):
        ends = sorted(found[doc])
        assert [0, *(end for _, end in ends)] == [*(start for start, _ in ends), length]
    assert sum(lengths) > 0.99 * 2048 * len(windows)
    assert sum(map(len, found.values())) < len(lengths) + 1.5 * len(windows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_as_whole_texts(name):
    # made-up texts around the strings of special tokens
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> A", "É  <|endoftext|>\n", "x<|startoftext|>Y's 12",
             "<|endoftext|", " <|EndOfText|>.é", ""]
    table = chunks.tokenizer_chunks({}, os.path.join(TOKENIZERS, name))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in table.ids([*texts, *texts])] == [
        ids_of(name, text, 0)[:-1] for text in [*texts, *texts]]


def test_long_ids_stay_exact_beside_a_null(spark, tmp_path):
    long = 2 ** 60 + 1
    df = spark.createDataFrame([(long, "one"), (None, "two")], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(df, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 1)
    assert {r.doc_id for r in pieces.collect()} == {long, None} and pieces.schema["doc_id"].dataType == df.schema["doc_id"].dataType
    token_files.write_token_files(df, str(tmp_path / "a"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 0)
    assert {r.doc_id for r in token_files.read_token_files(spark, str(tmp_path / "a")).collect()} == {long, None}
    assert token_files.read_token_files(spark, str(tmp_path / "a"), doc_id=long).count() == 1


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, 0)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    start = 0
    for r, row in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        want = ids_of("byte_bpe_50k.json", row[1], 0)
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (row[0], start, want)
        start += len(want)
    one = token_files.read_token_files(spark, str(tmp_path / "a"), doc_id=41).collect()
    assert [(r.doc_id, r.start) for r in one] == [(r.doc_id, r.start) for r in got if r.doc_id == 41]
    token_files.write_token_files(empty, str(tmp_path / "b"), path, 0)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_sentence_pieces_match_whole_texts(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    both = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, path), path)
    for r in both.collect():
        want = model.encode(rows[r.doc_id][1] or "")
        assert r.ids == want and r.decoded == model.decode(want)
    assert sentence_pieces.encode_pieces(empty, path).count() == 0


def test_boilerplate_goes_by_host(spark, empty):
    pages = [(i, f"Menu\nline {i}\n\n menu ", host) for i, host in enumerate("aaaabbbb")]
    pages[4:] = [(i, f"text {i}" + "\nMenu" * (i == 5), "b") for i in range(4, 8)] + [(8, None, None), (9, "", "a")]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id int, text string, source string"), max_ratio=0.5)
    assert {r.doc_id: (r.text, r.lines_removed) for r in got.collect()} == {
        **{i: (f"line {i}\n", 2) for i in range(4)}, 4: ("text 4", 0), 5: ("text 5\nMenu", 0), 6: ("text 6", 0),
        7: ("text 7", 0), 8: (None, 0), 9: ("", 0)}
    assert boilerplate.drop_boilerplate(empty).count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    rng = random.Random(4)

    def line(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    first, second = line(80), line(80).split()
    near = [f"{first}\n{' '.join([*second[:i], 'changed', *second[i + 1:]])}" for i in range(60)]
    pages = [*[f"{line(30)}\n{line(30)}" for _ in range(300)], *["\n".join([line(9)] * 2)] * 60, *near, "Notice", "Notice"]
    pages[:9] = [f"{page}\nNotice" for page in pages[:9]]  # on 3 percent of the pages
    docs = spark.createDataFrame([(i, page, "a") for i, page in enumerate(pages)], "doc_id int, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.drop_boilerplate(docs).collect()}
    assert got == {i: (page.removesuffix("\nNotice"), int(i < 9)) for i, page in enumerate(pages)}


def test_quality_statistics_and_verdicts(docs, rows, empty):
    got = quality_rules.apply_rules(docs).collect()
    for r in got:
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert sum(r.kept for r in got) >= 25 and len(got) == len(rows)
    assert quality_rules.apply_rules(empty).count() == 0


def test_search_matches_brute_force(spark, empty):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.standard_normal(8) / 3).tolist()) for i in range(600)]
    vectors[10:14] = [(10, None), (11, [1.0] * 7 + [float("nan")]), (12, [None] * 8), (13, vectors[0][1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    ints = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)
            for i, v in vectors if i not in (10, 11, 12)}
    want = {(q, n + 1, i, -s) for q in ints if q % 100 == 0 for n, (s, i) in enumerate(
        sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:10])}
    assert {tuple(r) for r in vector_search.search_top_k(df, df.where("vec_id % 100 = 0")).collect()} == want
    assert vector_search.search_top_k(df.limit(0), df.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        "https://EXAMPLE.net/en/x?q": ("example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/de": ("a.example.net", "/de", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://m.example.com/de/#t": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://b.net": ("b.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    df = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    got = url_filter.filter_urls(df, url_filter.EXAMPLE_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases


def test_language_model_finds_junk(spark, empty):
    rng = random.Random(2)
    words = ["the", "rain", "falls", "on", "green", "hills", "and", "rivers", "run", "slowly", "to", "old", "towns"]
    prose = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(200)]
    junk = ["".join(rng.choice("xq#%&zk$") for _ in range(800)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *junk, None, ""])],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in language_model.classify(docs, docs.where("doc_id < 100")).collect()}
    assert sorted(i for i, kept in got.items() if not kept) == list(range(200, 205)) and len(got) == 207
    assert language_model.classify(empty, empty).count() == 0


def test_copied_junk_and_wrong_words_are_rejected(spark):
    rng = random.Random(3)
    words = ["дождь", "идёт", "над", "зелёным", "полем", "и", "река", "течёт", "к", "старому", "городу"]

    def prose(n):  # every word has two that may follow
        at = [rng.randrange(11)]
        while len(at) < n:
            at.append((2 * at[-1] + rng.randint(1, 2)) % 11)
        return [words[i] for i in at]

    good = [" ".join(prose(150)) for _ in range(150)]
    letters = "".join(words)
    # made-up junk: copies of one text, letters in wrong words, and right words in wrong order
    copied = ["".join(rng.choice("xq#%&zk$") for _ in range(800))] * 600
    wrong = [" ".join("".join(rng.sample(letters, len(w))) for w in prose(150)) for _ in range(3)]
    shuffled = [" ".join(rng.sample(text, len(text))) for text in (prose(150) for _ in range(3))]
    long = ["".join(rng.choice("xq#%&zk$") for _ in range(30000))]
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate([*good, *copied, *wrong, *shuffled, *long])],
                                 "doc_id long, text string, lang string")
    got = language_model.classify(docs, docs.where("doc_id < 100")).where("kept").collect()
    assert sorted(r.doc_id for r in got) == list(range(150))


def test_digests_of_kept_words(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(50))
    spark.createDataFrame([(1, f"a  b\n{text}"), (2, text), (3, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {1: (52, 50, hashlib.sha256(b"a b").hexdigest()), 2: (50, 50, hashlib.sha256(b"").hexdigest()),
                   3: (0, 0, hashlib.sha256(b"").hexdigest())}
