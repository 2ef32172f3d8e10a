import json
import os
import zlib

import numpy as np
import pytest

from spendcast.llm.token_counts import count_tokens, stored_counts
from spendcast.llm.tokenizer import TextEncoder, encoder, tokenizer_version
from spendcast.llm.wavelet import WaveletMatrix, read_documents, read_matrix, write_tokens
from spendcast.llm.words import WordTable

BLANKS = [
    "", " ", "  ", "  a  b   c\n\n d  ", " a", "a \n b\n c  ", "a\n\n  b", "tab\t \tq", "nb    x", "a b \n", "it's we'll  don't", "a\0b c",
    "x<|endoftext|> y <|endoftext|>", "z  <|endoftext|>", "word " * 60_000,
    "Größe, naïve!? (see) end.) wait.... x² Ⅷ 3rd rock'n'roll' it's, 'tis '' don't. _a_ a_b well-known 你好。 Привет, e\u0301t\u00e9 \u00ad",
]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(texts, name="byte_bpe_50k.json"):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(spark, sf001, name):
    texts = BLANKS + [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(150).collect()]
    ids, lengths = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(texts, name)


def test_each_word_of_a_call_is_looked_up_once(monkeypatch):
    coder, asked = TextEncoder(tokenizer_file()), []
    rows = coder._words.rows
    monkeypatch.setattr(coder._words, "rows", lambda words: asked.append(words) or rows(words))
    coder.encode(["the cat and the dog", "", " the dog. the end"])
    assert [sorted(words) for words in asked] == [["", " and", " cat", " dog", " dog.", " end", " the", "the"]]


def test_special_tokens_of_letters_are_found_inside_words(tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["added_tokens"].append(spec["added_tokens"][0] | {"id": 60_000, "content": "stop"})  # made up for this test
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    texts = ["stop", " stop.", "nonstop words", "go on, then."]
    ids, lengths = TextEncoder(str(path)).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(texts, str(path))


def test_counts_come_from_the_cache_and_only_misses_are_added(spark, scratch_dir):
    rows = [(i, t, 1) for i, t in enumerate(BLANKS)] + [(100, None, 1), (101, " a", 1), (None, " a", 1), (None, "new", 1), (0, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    version = tokenizer_version(tokenizer_file())

    def check(some):
        got = sorted((r.id if r.id is not None else -1, r.n_bytes, r.n_tokens) for r in count_tokens(some, tokenizer_file(), scratch_dir).collect())
        given = [(r.doc_id, r.text or "") for r in some.collect()]
        counts = [len(x) for x in library_ids([t for _, t in given])]
        assert got == sorted((i if i is not None else -1, len(t.encode()), n) for (i, t), n in zip(given, counts))

    check(docs.where("doc_id < 8"))
    assert stored_counts(spark, scratch_dir, version).count() == 8
    check(docs)
    assert spark.read.parquet(scratch_dir).where("n_tokens > 0").groupBy("digest").count().where("count > 1").count() == 0
    assert stored_counts(spark, scratch_dir, version).count() == len(BLANKS) + 1
    check(docs.limit(0))


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50_257, 3_000), rng.integers(0, 50_257, 70_000), rng.integers(0, 3, 1_025), np.array([70_000, 0]), np.array([0]), np.array([], int)):
        ids = ids.astype(np.uint32)
        matrix = WaveletMatrix.build(ids)
        assert (matrix.decode() == ids).all()
        for at in range(0, len(ids), 97):
            token = int(ids[at])
            assert matrix.access(at) == token and matrix.count(token, at) == (ids[:at] == token).sum()
            assert matrix.locate(token, matrix.count(token, at)) == at
        assert matrix.count(1 << 20) == 0


def test_shards_give_back_every_document(spark, scratch_dir):
    texts = {i * 3: t for i, t in enumerate(BLANKS)} | {-5: "first", 1000: None}
    rows = [(i, t) for i, t in texts.items()] + [(None, "left out")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_tokens(docs, tokenizer_file(), scratch_dir, end_id=2, shard_tokens=50)
    table = spark.read.parquet(scratch_dir)
    got = {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(table).collect()}
    want, start = {}, 0
    order = sorted(texts)
    for i, ids in zip(order, library_ids([texts[i] or "" for i in order])):
        want[i] = (start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        start += len(ids) + 1
    assert got == want and table.count() > 3
    assert sum(read_matrix(r).count(2) for r in table.collect()) == len(texts)
    write_tokens(docs.limit(0), tokenizer_file(), scratch_dir + "-none")
    assert read_documents(spark.read.schema(table.schema).parquet(scratch_dir + "-none")).count() == 0


def test_long_rows_that_share_an_id_come_back_once_each(spark, scratch_dir):
    texts = ["a b c " * 40, "d e " * 50, "f " * 70]
    docs = spark.createDataFrame([(5, t) for t in texts] + [(6, "next")], "doc_id long, text string")
    write_tokens(docs.coalesce(1), tokenizer_file(), scratch_dir, shard_tokens=50)
    got = sorted(tuple(r) for r in read_documents(spark.read.parquet(scratch_dir)).select("start", "n_tokens", "id").collect())
    assert [i for *_, i in got] == [5, 5, 5, 6]
    assert sorted(n for _, n, _ in got) == sorted(map(len, library_ids([*texts, "next"])))
    assert all(start + n == after for (start, n, _), (after, *_) in zip(got, got[1:])) and got[0][0] == 0


def test_a_full_word_table_keeps_the_words_met_again():
    asked = []

    def letters(words):
        asked.extend(words)
        return np.array([ord(c) for w in words for c in w]), np.array([len(w) for w in words])

    table = WordTable(letters, limit=4)
    for words in (["the", "", "cat"], ["the", "sat", "the"], ["the", "on", "mat"], ["a", "b", "c", "d", "e", "the"], []):
        runs = table.gather(table.rows(words)) if words else []
        assert "".join(map(chr, runs)) == "".join(words)
    assert asked == ["the", "", "cat", "sat", "on", "mat", "a", "b", "c", "d", "e", "the"]
