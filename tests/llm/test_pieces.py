import os
import random

from spendcast.llm.pieces import decode_pieces, encode_pieces, piece_encoder

ODD = [
    "", " ", "   ", "a", " a", "  a  b ", "a\n\nb\t c", "aaaaaaa aaaa", "ﬁ 你好 😀x", "a\0b", "▁ a▁b", "x" * 3_000, "Hello, world! hello",
    "1234567890 12,345.67", "don't -- ... !!??", "ééé Ünï", "<s> </s> <unk> <0x41>",
]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file())


def test_pieces_equal_the_library_and_decode_exactly(spark, sf001):
    rng = random.Random(1)
    made_up = ["".join(rng.choices("abcdeinorst  ,.\n", k=rng.randrange(1, 200))) for _ in range(2_000)]
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()
    texts = ODD + made_up + [r.text for r in docs]
    ids, lengths = piece_encoder(model_file()).encode(texts)
    at = 0
    for text, want, n in zip(texts, library().encode(texts), lengths):
        got = ids[at : at + n].tolist()
        assert got == want, text[:200]
        if "▁" not in text:
            assert piece_encoder(model_file()).decode(got) == text
        at += n


def test_tables_with_odd_rows(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, None, "clash"), (1, "a", "clash"), (2, "word " * 100_000, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    encoded = encode_pieces(docs, model_file())
    got = encoded.collect()
    assert encoded.columns == ["doc_id", "text", "pieces"]
    assert [r.pieces for r in got] == library().encode([t or "" for _, t, _ in rows])
    back = decode_pieces(encoded, model_file(), text_col="again").collect()
    assert all(r.again == (r.text or "").replace("▁", " ") for r in back)
    assert encode_pieces(docs, model_file(), decoded_col="again").collect() == back
    assert encode_pieces(docs.limit(0), model_file()).count() == 0
