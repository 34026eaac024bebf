import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm import jobs
from starloom.llm.piece_encoding import PieceVocabulary, decode_ids, encode_texts, spans

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "   ", "a  b ", "\n\tx", "▁a▁▁", "<s> </s> <unk> <0x41>", "x² 2². ½", "日本語 テスト🎉​",
       "a\x00b", "é ﬁ ①", "A" * 3000, "word " * 60_000, "  two  gaps  " * 40_000]


@pytest.fixture(scope="module")
def own():
    return PieceVocabulary(MODEL, room=50)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from(["the ", "ing", "  ", "▁", ".\n", "²", "1.", "'s"]))))
def test_own_ids_and_texts_equal_those_of_the_library(own, parts):
    text = "".join(parts)
    ids = np.frombuffer(own.encode(text), "<i4")
    assert own.by_word and ids.tolist() == own.library.encode(text)
    assert own.decode(ids) == own.library.decode(ids.tolist())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 31_999), st.integers(3, 258)), max_size=12))
def test_any_ids_decode_as_in_the_library(own, ids):
    assert own.decode(np.array(ids, "<i4")) == own.library.decode(ids)


def test_the_library_mends_words_that_differ(monkeypatch):
    own = PieceVocabulary(MODEL)
    monkeypatch.setattr(own, "merge", list)  # merges nothing
    texts = ["hello there", " and  hello 12.", ""]
    assert [np.frombuffer(f, "<i4").tolist() for f in own.encode_all(texts)] == own.library.encode(texts)


def test_long_texts_are_cut_only_at_single_spaces():
    text = "ab  cd e " * 50 + "x" * 100
    assert " ".join(spans(text, 20)) == text and len(list(spans(text, 20))) > 5
    assert not any(part.startswith(" ") or part.endswith(" ") for part in spans(text, 20))


def test_round_trip_of_whole_texts(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([*enumerate(ODD), (3, "   "), (None, "no id")], "doc_id long, text string").selectExpr(
        "*", "1 as id", "'x' as ids")
    encoded = encode_texts(docs, MODEL)
    found = sorted((r["id"] if r["id"] is not None else 99, r["ids"]) for r in encoded.collect())
    assert [f[0] for f in found] == [0, 1, 2, 3, 3, *range(4, len(ODD)), 99]
    for key, ids in found:
        assert ids == library.encode("no id" if key == 99 else ODD[key] or "")
    texts = {r["id"]: r["ids"] for r in decode_ids(encoded, MODEL).collect()}
    assert all(texts[n] == library.decode(library.encode(t or "")) for n, t in enumerate(ODD))
    assert encode_texts(docs.limit(0), MODEL).collect() == []


def test_job_digests_ids_and_texts(spark, small):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = jobs.encoded_documents(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
