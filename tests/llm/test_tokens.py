import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airtime.llm import token_counts, token_store, unigram


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_numbers_come_back(values):
    numbers = np.array(values, "u4")
    assert token_store.unpack(*token_store.pack(numbers), len(numbers)).tolist() == values


def test_store_returns_the_ids_of_the_library(spark, docs, texts, tokenizer_dir, scratch):
    file = tokenizer_dir / "word_bpe_49k.json"
    library = Tokenizer.from_file(str(file))
    for kind in ("<u2", "<u4"):
        token_store.write_token_store(token_store.encode_documents(docs, file.read_text(), 2, kind), scratch + kind, kind)
        found = sorted(token_store.read_token_store(spark, scratch + kind).collect())
        start = 0
        for row, (doc_id, text) in zip(found, sorted(texts.items()), strict=True):
            ids = [*library.encode(text, add_special_tokens=False).ids, 2]
            assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
            assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)


def test_empty_store(spark, nothing, tokenizer_dir, scratch):
    text = (tokenizer_dir / "word_bpe_49k.json").read_text()
    token_store.write_token_store(token_store.encode_documents(nothing, text, 2), scratch + "/s")
    assert token_store.read_token_store(spark, scratch + "/s").count() == 0


@pytest.mark.parametrize("remembered", [token_counts.REMEMBERED_PIECES, 3])
def test_counts_are_those_of_whole_texts(docs, nothing, texts, tokenizer_dir, monkeypatch, remembered):
    """Also where tasks forget pieces."""
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", remembered)
    file = tokenizer_dir / "byte_bpe_50k.json"
    library = Tokenizer.from_file(str(file))
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(docs, file.read_text()).collect()}
    assert found == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.count_tokens(nothing, file.read_text()).count() == 0


def test_pieces_restore_every_text(docs, tokenizer_dir):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    rows = unigram.decode_texts(unigram.encode_texts(docs, model), model).collect()
    assert len(rows) == 14 and all(row.decoded == (row.text or "") and row.size == "x" for row in rows)


@given(st.text("abcdé 日", max_size=12))
def test_best_path_beats_all_others(text):
    """Small vocabulary made up for the test, against all segmentations."""
    pieces = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "▁ab", "é", "éa", "▁▁"]
    scores = [-3.0, -2.5, -2.25, -2.125, -3.5, -4.0, -4.25, -6.0, -5.5, -7.0, -7.5, -5.0]
    table = unigram.PieceTable((*(p.encode() for p in pieces), *[None] * 256), (*scores, *[0.0] * 256),
                               tuple(range(12, 268)))
    coder = unigram.Unigram(table)
    ids = coder.encode([text.encode()])[0]
    assert coder.decode(ids).decode() == text
    marked = "▁" + text.replace(" ", "▁") if text else ""
    best = [0.0] + [-np.inf] * len(marked)
    for end in range(1, len(marked) + 1):
        for start in range(max(0, end - 3), end):
            part = marked[start:end]
            single = coder.unknown if end - start == 1 else -np.inf
            best[end] = max(best[end], best[start] + (scores[pieces.index(part)] if part in pieces else single))
    numbers, total, at = np.frombuffer(ids, "<u4").tolist(), 0.0, 0
    while at < len(numbers):
        if numbers[at] < 12:
            total, at = total + scores[numbers[at]], at + 1
        else:
            lead = numbers[at] - 12
            total, at = total + coder.unknown, at + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    assert abs(total - best[-1]) < 1e-9


def test_piece_table_has_all_bytes(tokenizer_dir):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    table = unigram.read_pieces(model)
    assert len(table.pieces) == SentencePieceProcessor(model_proto=model).vocab_size()
    assert len(set(table.bytes_ids)) == 256


def test_words_score_as_in_the_exact_search_of_the_library(tokenizer_dir):
    """The model's type is changed from BPE to unigram for the test.  The
    library's n-best search is exact; its plain search can miss the best path."""
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model.replace(b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01", 1))
    words = ["the", "ariear", "Erthenin", "internationalisation", "don't", "Straßenbahn", "12,345.67", "étaient"]
    score = lambda ids: sum(map(library.get_score, ids))
    for word, ids in zip(words, unigram.Unigram(unigram.read_pieces(model)).encode([w.encode() for w in words]), strict=True):
        assert score(np.frombuffer(ids, "<u4").tolist()) == score(library.nbest_encode_as_ids(word, 2)[0])
