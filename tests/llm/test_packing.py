from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import Capacity, WordCache, best_fit, cut_pieces, join_sequences, pack_pieces

TEXTS = [None, "", " ", "Hello, World!", "it's 2024\tnow\u00a0then \x01 odd\x1cone\r\nCAFÉ e\u0301 ΟΔΟΣ İx <|endoftext|>", "a<|ENDOFTEXT|>b <|startoftext|",
         "a  b\n\nc...d the, the. the!!*** x's, …, it's. e\u0301, <|a|> don't!'s.", "naïve \u2028 日本語 テスト", "word " * 3000, "\x01", "x" * 9000]


def test_ids_equal_those_of_the_whole_text(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    cache = WordCache(tokenizer, room=3)
    texts = [t or "" for t in TEXTS]
    for some in (texts, texts[:4], texts[3:], []):
        for text, ids in zip(some, cache.encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def check_layout(rows, capacity):
    placed = defaultdict(list)
    for r in rows:
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity.tokens and len(parts) <= capacity.documents
        assert len(parts) == 1 or sum(n * n for _, n in parts) <= capacity.cost
    return len(placed)


def test_documents_come_back_whole_from_their_sequences(documents, tokenizer):
    pieces = cut_pieces(documents(*enumerate(TEXTS)), tokenizer, longest=1000)
    packed = pack_pieces(pieces, Capacity(tokens=1000)).cache()
    rows = packed.collect()
    check_layout(rows, Capacity(tokens=1000))
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in join_sequences(packed).collect()}
    plain = Tokenizer.from_file(tokenizer)
    for key, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["id"] == key), key=lambda r: r["piece"])
        data = b"".join(whole[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])] for r in own)
        assert np.frombuffer(data, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in own] == [1000 * i for i in range(len(own))]


@pytest.mark.parametrize("capacity", [
    Capacity(), Capacity(documents=3), Capacity(cost=5_000_000), Capacity(by_norm=False)])
def test_every_capacity_holds_and_sequences_are_full(capacity):
    lengths = np.random.default_rng(2).integers(1, 2500, 3000)
    sequence, offset = best_fit(lengths, capacity)
    used = check_layout([{"sequence_id": s, "offset": o, "length": n}
                         for s, o, n in zip(sequence, offset, lengths)], capacity)
    if capacity.documents > 3 and capacity.cost > 5_000_000:
        assert used <= 1.01 * lengths.sum() / capacity.tokens + 1


def test_groups_share_their_part_filled_sequences(spark):
    lengths = np.random.default_rng(3).integers(1, 900, 2000).tolist()
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "id long, piece int, length long")
    rows = pack_pieces(pieces, Capacity(tokens=1000), group=50).collect()
    assert sorted(r["id"] for r in rows) == list(range(2000))
    used = check_layout(rows, Capacity(tokens=1000))
    alone = check_layout([{"sequence_id": (lot, s), "offset": o, "length": n} for lot in range(40) for s, o, n in zip(
        *best_fit(np.array(lengths[50 * lot:50 * lot + 50]), Capacity(tokens=1000)), lengths[50 * lot:50 * lot + 50])],
        Capacity(tokens=1000))
    assert used < alone - 10


def test_an_empty_table_gives_no_pieces(documents, tokenizer):
    assert pack_pieces(cut_pieces(documents(), tokenizer)).collect() == []
