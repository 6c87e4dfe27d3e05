"""Token operators against the tokenizer libraries."""

import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, packing, token_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(documents, rows, tokenizer_dir):
    ranks = byte_bpe.read_ranks(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((r.doc_id or 0, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in byte_bpe.encode_documents(documents, ranks).collect())
    want = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        want.append((doc_id or 0, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()))
    assert got == sorted(want)


def test_sequences_hold_each_id_once_without_padding(documents, rows, tokenizer_dir):
    encode = library(tokenizer_dir, "word_bpe_49k.json")
    packed = packing.pack_documents(documents.dropDuplicates(["doc_id"]), packing.read_definition(tokenizer_dir, "word_bpe_49k.json"), end_id=1, longest=256).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    for doc_id, text in dict(rows).items():
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start)
        assert all(r.length <= 256 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.offset == 0 for r in pieces)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*encode(text), 1]


def test_sequences_are_read_from_one_folder_per_length(spark, documents, data_dir, tokenizer_dir):
    packed = packing.pack_documents(documents, packing.read_definition(tokenizer_dir, "word_bpe_49k.json"), end_id=1, longest=256)
    grouped = packing.grouped_by_length(packed)
    assert grouped.schema.simpleString() == packed.schema.simpleString()
    assert sorted(map(str, grouped.drop("sequence_id").collect())) == sorted(map(str, packed.drop("sequence_id").collect()))
    assert all(f"/length={r.length}/" in r.file for r in grouped.select("length", F.input_file_name().alias("file")).collect())
    assert packing.grouped_by_length(packed.limit(0)).count() == 0
    assert all("/length=" in file for file in packing.run_packed_sequences(spark, f"{data_dir}/sf0.001", tokenizer_dir).inputFiles())


def test_token_files_give_back_all_ids_in_order(spark, documents, rows, tokenizer_dir, tmp_path):
    encode = library(tokenizer_dir, "byte_bpe_50k.json")
    once = documents.dropDuplicates(["doc_id"])
    token_store.write_tokens(once, str(tmp_path / "t"), packing.read_definition(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    got = [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text in sorted(dict(rows).items(), key=lambda r: (r[0] is not None, r[0])):
        ids = [*encode(text), 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert [r.doc_id for r in token_store.read_tokens(spark, str(tmp_path / "t"), doc_ids=[8]).collect()] == [8]
    token_store.write_tokens(once.limit(0), str(tmp_path / "e"), packing.read_definition(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "e")).count() == 0
