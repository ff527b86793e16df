"""Token ids, packing and token files against the tokenizer run on whole texts."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandline.llm import packing, token_files
from strandline.llm.storage import open_input, open_output
from strandline.llm.tokens import text_encoder


def whole(tokenizer, text, end):
    t = Tokenizer.from_file(tokenizer)
    return [*t.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]),
                              st.sampled_from(" \n'stdm<|>ßÄéΣİ1²")), max_size=40))
def test_word_by_word_equals_whole_text(tokenizer, text):
    ids = np.frombuffer(text_encoder(tokenizer).encode(text), "<u4").tolist()
    assert ids == whole(tokenizer, text, 0)[:-1]


def test_other_tokenizers_encode_whole_texts(tokenizer):
    path = tokenizer.replace("word_bpe_49k", "byte_bpe_50k")
    ids = np.frombuffer(text_encoder(path).encode("Two  words\n"), "<u4").tolist()
    assert ids == whole(path, "Two  words\n", 0)[:-1]


def test_packing_is_gapless_and_whole(odd_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, tokenizer, window=64).collect()
    want = {r.doc_id: whole(tokenizer, r.text, 1) for r in odd_docs.collect()}
    got = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
    assert got == want
    at = 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert (r.sequence_id, r.offset) == divmod(at, 64) and 0 < r.length <= 64 - r.offset
        at += r.length


def test_token_files_round_trip(odd_docs, tokenizer):
    rows = token_files.read_documents(token_files.write_token_files(odd_docs, tokenizer)).collect()
    start = 0
    for got, doc in zip(sorted(rows), sorted(odd_docs.collect()), strict=True):
        ids = whole(tokenizer, doc.text, 2)
        assert tuple(got) == (doc.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_empty_tables(no_docs, tokenizer):
    assert packing.pack_documents(no_docs, tokenizer).count() == 0
    assert token_files.read_documents(token_files.write_token_files(no_docs, tokenizer)).count() == 0


@pytest.mark.parametrize("vocabulary", [2, 300, 49_408, 100_000, 2**32])
def test_files_of_any_width_allow_random_access(tmp_path, monkeypatch, vocabulary):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    ids = np.random.default_rng(0).integers(0, vocabulary, 1_234).astype("<u4")
    bits = token_files.bits_needed(vocabulary)
    writer = token_files.TokenFileWriter(open_output(f"{tmp_path}/a/ids"), bits)
    for number, part in enumerate(np.split(ids, [0, 5, 333, 1_000])):
        writer.add(number, part)
    writer.close()
    with open_input(f"{tmp_path}/a/ids") as source:
        file = token_files.TokenFile(source)
        assert file.documents.tolist() == [[0, 0], [1, 5], [2, 328], [3, 667], [4, 234]]
        for start, stop in ((0, 1_234), (99, 101), (250, 250), (1_233, 1_234)):
            assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert len(token_files.pack(ids[:100], bits)) == -(-100 * bits // 8)
