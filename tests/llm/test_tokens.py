"""Encoders equal the tokenizers library; token files give back every id."""

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from samples import SCHEMA, documents

from clinlake.llm.bpe import ForcedBoundaryBpe, decode_tokens, encode_texts
from clinlake.llm.queries import vocabulary
from clinlake.llm.text import ChunkMemory
from clinlake.llm.token_files import ChunkedTokenizer, Codes, pack, read_token_files, write_token_files

tokenizers = pytest.importorskip("tokenizers")


def _library(name):
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_forced_boundaries_give_the_library_s_ids_and_text(spark):
    rows, words, library = documents(), vocabulary("word_bpe_49k.json"), _library("word_bpe_49k.json")
    got = decode_tokens(encode_texts(spark.createDataFrame(rows, SCHEMA), words), words).collect()
    encoded = [library.encode(text or "", add_special_tokens=False).ids for _, text, _ in rows]
    want = [(i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))
            for (i, _, _), ids in zip(rows, encoded, strict=True)]
    assert sorted(((r[0], bytes(r[1]), r[2]) for r in got), key=repr) == sorted(want, key=repr)


def test_token_files_return_what_the_library_encodes(spark, tmp_path):
    rows, library, at = documents(), _library("byte_bpe_50k.json"), 0
    write_token_files(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "ids"), vocabulary("byte_bpe_50k.json"))
    got = read_token_files(spark, str(tmp_path / "ids")).collect()
    ids = [(i, [*library.encode(text or "", add_special_tokens=False).ids, 0]) for i, text, _ in rows]
    assert sorted(((r["id"], r["n_tokens"], r["token_crc32"]) for r in got), key=repr) == sorted(
        ((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids), key=repr)
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    assert [r["id"] for r in sorted(got, key=lambda r: r["start"])] == sorted((i for i, _ in ids), key=lambda i: -1 if i is None else i)


def test_words_encoded_apart_from_the_signs_after_them_give_the_library_s_ids():
    rnd = np.random.default_rng(5)
    parts = ["it", "'s", "'", "'re", "é", "—", "…", ".", ",", "..", "(", "a1", "12", " ", "  ", "\n", "\t", "\x1f", "\x00", "_", "日", "<|", "|>"]
    texts = ["".join(rnd.choice(parts, rnd.integers(0, 25))) for _ in range(3000)]
    library = _library("byte_bpe_50k.json")
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    tokenizer = ChunkedTokenizer(vocabulary("byte_bpe_50k.json"))
    for _ in range(2):  # the second time from memory
        ids, bounds = tokenizer.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == want


def test_chunks_that_share_a_place_in_memory_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(ChunkMemory, "PLACES", 4)
    monkeypatch.setattr(ChunkMemory, "MOST_IDS", 500)
    library, tokenizer = _library("byte_bpe_50k.json"), ChunkedTokenizer(vocabulary("byte_bpe_50k.json"))
    for seed in range(5):
        texts = [text for _, text, _ in documents(seed)[:34]]
        ids, bounds = tokenizer.encode(pa.array(texts))
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == want


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 4096, 5000])
def test_any_token_is_read_alone(size):
    ids = np.random.default_rng(size).choice([3, 255, 256, 50_000, 70_000, 2**32 - 1], size).astype(np.uint32)
    codes = Codes(pack(ids))
    assert len(codes) == size
    assert [codes[i] for i in range(0, size, 7)] == ids[::7].tolist()
    for start, end in ((0, size), (size // 3, size // 2), (size, size)):
        assert codes.range(start, end).tolist() == ids[start:end].tolist()


def colliding_words(length: int) -> tuple[str, str]:
    """Two words, made up for the test, that any polynomial hash modulo 2**64 takes for the same."""
    bits = [i.bit_count() % 2 for i in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_equal_hashes_get_their_own_ids(name):
    one, other = colliding_words(2048)
    library = _library(name)
    encoder = ForcedBoundaryBpe(vocabulary(name)).memory if name.startswith("word") else ChunkedTokenizer(vocabulary(name))
    for texts in ([f"x {one} y", f"x {other} y"], [f"x {other} y {one}"], [f"x {one} y {other}"]):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [
            library.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_words_take_seconds_and_equal_the_library():
    rnd, library, encoder = np.random.default_rng(3), _library("word_bpe_49k.json"), ForcedBoundaryBpe(vocabulary("word_bpe_49k.json"))
    for size in (65, 300, 5000, 300_000):
        word = "".join(rnd.choice(list("etaoinshrdlu"), size))
        began = time.process_time()
        got = np.frombuffer(encoder.encode(word), "<u4").tolist()
        assert time.process_time() - began < 30
        if size <= 5000:
            assert got == library.encode(word, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode("a" * 1000), "<u4").tolist() == library.encode("a" * 1000, add_special_tokens=False).ids
