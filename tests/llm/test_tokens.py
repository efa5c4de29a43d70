"""Token files and their range code against plain tokenizing, on texts and ids made up here."""
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import rangecoder, tokens

WORDS = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
BYTES = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
TEXTS = ["One  two\n\tthree", "", None, "It's 2024 — ça va?", "ΑΣ Σ ΑΣ.", "<|endoftext|> # ## #", "x" * 5000,
         "many words here " * 3000, " ́a é  b\x1c c\x85d", "One  two\n\tthree"]


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 9000, list(range(5000)), np.random.default_rng(1).integers(0, 49408, 12000),
    np.random.default_rng(2).geometric(0.01, 30000), [3, 1, 4, 1, 5] * 4000], ids=len)
def test_ids_come_back(ids):
    ids = np.array(ids, np.int64)
    packed = rangecoder.encode(ids)
    assert rangecoder.decode(packed).tolist() == ids.tolist()
    assert len(packed) < 8 * len(ids) + 60


def test_repeats_take_less_room_than_noise():
    noise = np.random.default_rng(3).integers(0, 1000, 20000)
    assert len(rangecoder.encode(np.resize(noise[:300], 20000))) < len(rangecoder.encode(noise)) / 4
    # Ten bits for each id, and five bytes for each different one in the head.
    assert len(rangecoder.encode(noise)) < 1.05 * (20000 * 10 / 8 + 1000 * 5)


def test_damage_is_noticed():
    packed = bytearray(rangecoder.encode(np.arange(6000) % 50))
    packed[-400] ^= 1
    with pytest.raises(ValueError):
        rangecoder.decode(bytes(packed))
    with pytest.raises(ValueError):
        rangecoder.decode(b"none" + bytes(packed[4:]))


@pytest.mark.parametrize("definition", [WORDS, BYTES], ids=["words", "bytes"])
def test_tokens_are_those_of_the_tokenizer(definition):
    plain = Tokenizer.from_str(definition)
    for text in filter(None, TEXTS):
        assert tokens.tokenizer(definition)(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("definition", [WORDS, BYTES], ids=["words", "bytes"])
def test_signs_case_and_scripts_keep_their_tokens(definition):
    draw = np.random.default_rng(4)
    parts = [*"aAbZzéÉßŸÿñÑ×÷½²ªµ'’—ΣσıİŉØ=<|>_!#.,$%09中한 \n\t\r\v\0\x1c\x85\xa0\u0301", "<|endoftext|>", "<|ENDOFTEXT|>", "it's", "Words"]
    texts = ["".join(draw.choice(parts, n)) for n in draw.integers(0, 40, 3000)]
    plain = Tokenizer.from_str(definition)
    for text, ids in zip(texts, tokens.batch_tokenizer(definition)(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_letters_are_one_piece_in_any_case_and_beside_any_sign():
    pieces, ends = tokens._pieces(["Été, été!", "", "ÉTÉ... (Été) don't"], parted=True)
    assert {p for p in pieces.to_pylist() if p.isalpha()} == {"été"} and "don't" in pieces.to_pylist()
    assert ends.tolist() == [5, 5, 13]


def test_long_runs_take_few_steps(monkeypatch):
    steps, step = [], rangecoder._Lanes.step
    monkeypatch.setattr(rangecoder._Lanes, "step", lambda self, *ids: steps.append(1) or step(self, *ids))
    ids = np.random.default_rng(5).geometric(0.01, 1 << 21)
    assert (rangecoder.decode(rangecoder.encode(ids)) == ids).all()
    assert len(steps) <= 2 * 1024


def test_blocks_stand_alone(monkeypatch):
    monkeypatch.setattr(rangecoder, "BLOCK", 3000)
    ids = np.random.default_rng(6).geometric(0.01, 10001)
    assert rangecoder.decode(rangecoder.encode(ids)).tolist() == ids.tolist()


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "RUN", 2000)  # several runs in a file
    rows = [(i * 7 % 10, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "again", "x", 1), (3, "again", "x", 1), (None, "no key", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, ids int").repartition(3)
    tokens.write_tokens(docs, f"{scratch}/files", WORDS, end=2)
    found = sorted(tokens.read_tokens(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_str(WORDS)
    want = {}
    for key, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want.setdefault(key, []).append(zlib.crc32(ids))
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is None, k))
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found[:-1]]).tolist()
    assert all(zlib.crc32(r.ids) in want[r.id] for r in found) and sum(map(len, want.values())) == len(found)


def test_no_documents(spark, scratch):
    tokens.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files", WORDS, end=2)
    assert tokens.read_tokens(spark, f"{scratch}/files").count() == 0
