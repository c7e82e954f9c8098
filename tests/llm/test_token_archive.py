"""Test that archives round-trip token IDs exactly. All texts and corruption are synthetic."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from formcast.llm import encoding
from formcast.llm.encoding import Encoder
from formcast.llm.token_archive import TokenArchive, write_token_archive
from formcast.sources.files import write_bytes
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_WORDS = (
    "<|endoftext|> <|ENDOFTEXT|> It'S 'll J\u030c \u0301 ΟΔΟΣ İ ß×ÿ".split()
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[(WORDS, False), (WORDS, True), (BYTES, False)])
def both(request):
    name, encode_special_tokens = request.param
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = encode_special_tokens
    return (
        Encoder(Path(get_tokenizer_path(name)).read_bytes(), 2, encode_special_tokens),
        tokenizer,
    )


def assert_same_ids(encoder, tokenizer, texts):
    actual = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_WORDS)
        | st.text(st.characters(max_codepoint=255))
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(both, pieces):
    assert_same_ids(*both, ["".join(pieces), " ".join(pieces)])


def test_encodes_latin_characters_in_varied_contexts_with_cache_eviction(
    both, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_PIECES", 10)
    assert_same_ids(
        *both, [f"{c} a{c}B {c}{c}. '{c} 1{c}" for c in map(chr, range(0x250))]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    generated = [
        (rng.getrandbits(40) - 2**39, generate_prose(rng, rng.randint(1, 60)))
        for _ in range(600)
    ]
    return [
        *generated,
        generated[0],
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_prose(rng, 9000) * 30),
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokens") / "new é%20")
    return write_token_archive(
        documents(spark, rows), folder, get_tokenizer_path(WORDS), 2
    )


def expected(rows, tokenizer_name=WORDS, eos_id=2):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for _, text in rows
    ]
    return list(
        zip((row[0] for row in rows), accumulate(map(len, ids), initial=0), ids)
    )


def stored(archive, *filters):
    rows = archive.read(*filters).collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_documents_round_trip_in_order_via_reader_and_standard_zstd(archive, rows):
    assert stored(archive) == (expected_rows := expected(rows))
    dictionary = zstandard.ZstdCompressionDict(
        Path(archive.folder, "dictionary.zstd").read_bytes()
    )
    parts = sorted(Path(archive.folder, "data").glob("*.zst"))
    data = b"".join(part.read_bytes() for part in parts)
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(data, read_across_frames=True)
        .read()
    )
    assert len(parts) > 1
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        n for _, _, ids in expected_rows for n in ids
    ]


def test_dictionary_improves_compression_of_short_documents(archive, rows):
    short_docs = [np.array(ids, "<u2").tobytes() for _, _, ids in expected(rows[:-1])]
    baseline_size = sum(
        map(
            len, map(zstandard.ZstdCompressor(write_checksum=True).compress, short_docs)
        )
    )
    assert (
        sum(
            n
            for (n,) in collect_sorted_rows(
                archive.index().filter("doc_id != 3"), "n_bytes"
            )
        )
        < 0.8 * baseline_size
    )


def test_point_lookup_needs_only_one_frame_and_corruption_is_detected(
    spark, rows, tmp_path
):
    archive = write_token_archive(
        documents(spark, rows[:50]), f"{tmp_path}/a", get_tokenizer_path(WORDS), 2
    )
    doc_id, start, ids = expected(rows[:50])[20]
    entry = archive.index().filter(f"doc_id = {doc_id}").first()
    data_file = Path(archive.folder, "data", entry.file)
    data = data_file.read_bytes()
    end = entry.offset + entry.n_bytes
    for part in data_file.parent.glob("*.zst"):
        part.write_bytes(data[:40] + bytes(part.stat().st_size))
    data_file.write_bytes(
        data[:40].ljust(entry.offset) + data[entry.offset : end] + bytes(len(data))
    )
    assert stored(archive, f"doc_id = {doc_id}") == [(doc_id, start, ids)]
    with pytest.raises(PythonException, match="ZstdError"):
        stored(archive)
    write_bytes(spark, f"{archive.folder}/dictionary.zstd", b"another")
    with pytest.raises(ValueError, match="not the one"):
        archive.read()


@pytest.mark.parametrize("few", [[], [(5, " Two  words\n")]])
def test_four_byte_ids_round_trip_with_too_few_rows_to_train_dictionary(
    spark, tmp_path, few
):
    archive = write_token_archive(
        documents(spark, few), f"{tmp_path}/a", get_tokenizer_path(BYTES), 2**32 - 1
    )
    assert archive.description()["id_bytes"] == 4
    assert stored(archive) == expected(few, BYTES, 2**32 - 1)


def test_duplicate_doc_ids_are_ordered_deterministically(spark, tmp_path):
    duplicate_id_rows = [(1, f"text {n}") for n in range(20)]
    first, second = (
        stored(
            write_token_archive(
                documents(spark, input_rows),
                f"{tmp_path}/{n}",
                get_tokenizer_path(WORDS),
                2,
            )
        )
        for n, input_rows in enumerate([duplicate_id_rows, duplicate_id_rows[::-1]])
    )
    assert first == second and len(first) == 20


def test_rejects_overwriting_existing_archive_and_reading_incomplete_archive(
    spark, archive, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_archive(
            documents(spark, []), archive.folder, get_tokenizer_path(WORDS), 2
        )
    with pytest.raises(FileNotFoundError):
        TokenArchive(spark, str(tmp_path)).read()
