"""Byte-pair encoding and token files against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from vitalake.llm import byte_pair, token_files
from vitalake.llm.elias_fano import EliasFano

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain(folder):
    ranks = byte_pair.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_match_the_pattern(plain):
    rng = random.Random(3)
    texts = ["".join(rng.choices("a b'stre vlmd1é \n\t  ''!.;中٣ \x1c\x85", k=rng.randint(0, 60))) for _ in range(3000)]
    import regex
    body, starts, limits = byte_pair.split_pieces(texts, byte_pair.code_point_classes())
    pieces = [body[a:b].decode() for a, b in zip(starts, [*starts[1:], len(body)])]
    firsts = [0, *(limits[:-1] + 1)]
    assert [pieces[a:b] for a, b in zip(firsts, limits)] == [regex.findall(PATTERN, t) for t in texts]


def test_pieces_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(byte_pair.PrefixHash, "of", lambda self, start, stop: (stop - start) % 2)
    data = np.frombuffer(b"ab" b"cd" b"ab" b"x" b"efgh" b"x", np.uint8)
    starts = np.array([0, 2, 4, 6, 7, 11])
    first, which = byte_pair.distinct_pieces(data, starts, np.append(starts[1:], len(data)))
    assert first[which].tolist() == [0, 1, 0, 3, 4, 3]


def test_round_trip_of_odd_rows(odd_docs, no_docs, plain):
    got = byte_pair.round_trip_digests(odd_docs).collect()
    want = []
    for row in odd_docs.collect():
        ids = np.array(plain.encode_ordinary(row.text or ""), "<u4").tobytes()
        want.append((row.doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert byte_pair.round_trip_digests(no_docs).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 9, 1000, 2**40], [2**63], list(range(300))])
def test_elias_fano_returns_every_value(values):
    packed = b"ab" + EliasFano.of(np.array(values, np.uint64)).to_bytes()
    coded, end = EliasFano.read(packed, 2)
    assert end == len(packed)
    assert coded.select(np.arange(coded.n)).tolist() == values


def test_token_files_of_odd_rows(spark, odd_docs, no_docs, folder, tmp_path):
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, f"{folder}/byte_bpe_50k.json", 2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    order = [r.doc_id for r in got]
    assert order == sorted(order, key=lambda d: (d is not None, d))
    start = 0
    for row in got:
        assert row.start == start
        start += len(row.ids) // 4
    want = [(r.doc_id, zlib.crc32(np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
            for r in odd_docs.collect()]
    assert sorted(map(repr, ((r.doc_id, zlib.crc32(r.ids)) for r in got))) == sorted(map(repr, want))
    empty = str(tmp_path / "none")
    token_files.write_token_files(no_docs, empty, f"{folder}/byte_bpe_50k.json", 2)
    assert token_files.read_token_files(spark, empty).count() == 0
