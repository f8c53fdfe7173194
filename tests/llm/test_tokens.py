"""Token files and byte-level BPE against the tokenizer libraries on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import byte_bpe, token_files
from salesmart.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def word_bpe(tokenizers) -> str:
    return f"{tokenizers}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def ranks(tokenizers) -> str:
    return f"{tokenizers}/byte_bpe_multi_50k.tiktoken"


# Invented for the test: case, accents in both normal forms, contractions, odd blanks, special token names.
STRANGE = ["It's Größe, été; ÉTÉ!", "a b c\x1cd İstanbul ΣΑΣ σας", "<|endoftext|> <|ENDOFTEXT|>x 12ab!?",
           "don't'll '' ''s", "日本語 テスト 🙂🙂", "ß_ß --- ... a.b.c", "ſtraße ﬁn K", ""]


def test_words_encode_like_whole_texts(word_bpe, odd_texts):
    whole, encoder = Tokenizer.from_file(word_bpe), token_files.WordEncoder(word_bpe)
    for text in [*STRANGE, *(t or "" for _, t in odd_texts)]:
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == expected, text[:80]


def test_token_files_round_trip(spark, odd_docs, odd_texts, word_bpe, tmp_path):
    whole, folder = Tokenizer.from_file(word_bpe), str(tmp_path / "files")
    rows = odd_docs.unionByName(odd_docs.where("doc_id = 7")).unionByName(
        odd_docs.where("doc_id in (14, 21)").selectExpr("cast(null as long) as doc_id", "* except (doc_id)"))
    token_files.write_token_files(rows, folder, word_bpe, end_id=2)
    texts = dict(odd_texts)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, None, *sorted([*texts, 7])]
    start = 0
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
        if row["doc_id"] is not None:
            assert ids == [*whole.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
    one = token_files.read_document(spark, folder, 70)
    assert one.tolist() == [*whole.encode(texts[70] or "", add_special_tokens=False).ids, 2]
    assert token_files.read_document(spark, folder, 71) is None


def test_no_token_files(spark, no_docs, word_bpe, tmp_path):
    token_files.write_token_files(no_docs, str(tmp_path / "none"), word_bpe, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(-2 ** 63, 2 ** 63 - 1, n))
    assert sorted(PerfectHash.build(keys)(keys).tolist()) == list(range(len(keys)))


def test_perfect_hash_refuses_equal_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]))


def test_parts_of_long_texts_give_the_same_ids(ranks, odd_texts):
    encoding = byte_bpe.load_encoding(ranks)
    for text in [*STRANGE, *(t or "" for _, t in odd_texts)]:
        parts = list(byte_bpe.safe_parts(text, 7))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_decoding_gives_the_bytes_back(odd_docs, odd_texts, ranks):
    encoding = byte_bpe.load_encoding(ranks)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, ranks), ranks).collect()
    assert len(rows) == len(odd_texts)
    texts = dict(odd_texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (ids, row["n_tokens"]) == (encoding.encode_ordinary(text), len(ids))
        assert bytes(row["decoded"]) == text.encode()


def test_very_long_text_without_blanks(ranks):
    encoding, text = byte_bpe.load_encoding(ranks), "ab" * 300_000
    assert byte_bpe.decode(encoding, byte_bpe.encode(encoding, text)) == text.encode()


def test_long_white_space(ranks):
    encoding = byte_bpe.load_encoding(ranks)
    for blanks in (" " * 1500, "\n" * 1001, " \n\u2003" * 700, "\x1c" * 1200, "\t" * 999):
        for text in (blanks, "a" + blanks, blanks + "b", "c." + blanks + "'s", f"{blanks}\nd{blanks} e {blanks}"):
            assert byte_bpe.encode(encoding, text).tolist() == encoding.encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_two_million_blanks(ranks, blank):
    encoding = byte_bpe.load_encoding(ranks)
    for text in (blank * 2_000_000 + "end", "start" + blank * 2_000_000 + "end", "start" + blank * 2_000_000):
        assert byte_bpe.decode(encoding, byte_bpe.encode(encoding, text)) == text.encode()
