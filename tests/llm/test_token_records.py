import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from cohortkit.llm import tokens
from cohortkit.llm.checksums import crc32c
from cohortkit.llm.jobs import TOKENIZER, export_token_records
from cohortkit.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from cohortkit.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_path(TOKENIZER), 2)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc_bit_by_bit(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(message):
    crc = crc_bit_by_bit(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def read_payloads(path):
    """Read a record file sequentially without the index, verifying checksums and yielding each payload."""
    with path.open("rb") as file:
        while length_bytes := file.read(8):
            assert file.read(4) == masked_crc(length_bytes)
            payload = file.read(int.from_bytes(length_bytes, "little"))
            assert file.read(4) == masked_crc(payload)
            yield payload


def test_crc32c_matches_reference_across_message_lengths():
    messages = [
        np.random.default_rng(size).bytes(size)
        for size in [*range(140), 1019, 1020, 1021, 20_000]
    ]
    assert crc32c(messages).tolist() == list(map(crc_bit_by_bit, messages))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


@given(
    st.lists(
        st.lists(
            st.text(max_size=4) | st.sampled_from([*" \n\x0b\x01'sΣ́", "<|endoftext|>"])
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(
    encoder, plain_ids, text_fragments
):
    texts = list(map("".join, text_fragments))
    ids = encoder.encode(pa.array(texts))
    assert [ids[row].tolist() for row in range(len(texts))] == [
        [*plain_ids(text), 2] for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_word_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 3000)
    encoder = TextEncoder.from_file(tokenizer_path(name), 0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for text in (f" {prose(seed, 80)}\n\n" for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *tokenizer.encode(text).ids,
            0,
        ]


def test_record_files_contain_all_rows_sorted_by_doc_id(
    spark, as_if_large, tmp_path, encoder, plain_ids
):
    index = write_token_records(
        documents(spark, EDGE_CASE_DOCUMENTS), str(tmp_path / "with space"), encoder
    )
    expected = [
        (doc_id, pack_token_ids([*plain_ids(text), 2]))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(read_token_records(index).select("doc_id", "token_ids"), expected)

    paths = sorted((tmp_path / "with space" / "records").iterdir())
    headers = [
        struct.unpack_from("<q?", payload)
        for path in paths
        for payload in read_payloads(path)
    ]
    non_null_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    )
    assert len(paths) > 1 and [
        doc_id if has_id else None for doc_id, has_id in headers
    ] == [*non_null_ids, None, None]


def test_read_shuffled_is_deterministic_per_seed_and_preserves_large_token_ids(
    spark, tmp_path, encoder
):
    large_id_encoder = TextEncoder(encoder.definition, end_id=70_000)
    index = write_token_records(
        documents(spark, [(doc_id, "") for doc_id in range(50)]),
        str(tmp_path),
        large_id_encoder,
    )
    rows, same_seed_rows, other_seed_rows = (
        read_shuffled(index, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        rows == same_seed_rows != other_seed_rows
        and sorted(rows) == sorted(other_seed_rows) != rows
    )
    assert {row.token_ids for row in rows} == {pack_token_ids([70_000])}


@pytest.mark.parametrize(
    "position",
    [0, 9, 25, -1],
    ids=["length", "its checksum", "payload", "payload checksum"],
)
def test_reading_corrupt_record_raises(spark, tmp_path, encoder, position):
    index = write_token_records(
        documents(spark, [(1, "some words to store")]), str(tmp_path), encoder
    )
    [path] = (tmp_path / "records").iterdir()
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray(path.read_bytes())
    content[position] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match="damaged record at byte 0"):
        read_token_records(index).collect()


def test_write_accepts_empty_input_and_rejects_existing_output(
    spark, tmp_path, encoder
):
    assert read_token_records(
        write_token_records(documents(spark, []), str(tmp_path), encoder)
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(documents(spark, [(1, "more")]), str(tmp_path), encoder)


def test_job_reports_token_offset_of_each_document(
    spark, as_if_large, tiny_dir, tiny_documents, plain_ids
):
    tokens_by_doc = {doc_id: [*plain_ids(text), 2] for doc_id, text in tiny_documents}
    offsets = dict(
        zip(tokens_by_doc, accumulate(map(len, tokens_by_doc.values()), initial=0))
    )
    expected = [
        (doc_id, offsets[doc_id], len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert_same_rows(export_token_records(spark, tiny_dir), expected)
