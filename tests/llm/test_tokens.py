import base64
import os
import random

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.odd_rows import ODD_TEXTS, no_docs, odd_docs, prose
from vidlake.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash, decode_documents, encode_documents
from vidlake.llm.packing import pack, pack_documents, step_groups
from vidlake.llm.segments import Memo, encode_texts, segments, windows
from vidlake.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    found = PerfectHash(keys)
    assert sorted(map(found.slot, keys)) == list(range(5000))
    assert found.slot(b"none of them") == -1


def test_windows_cut_only_before_a_space_after_a_character():
    text = "ab  cd ef\n gh " * 50
    parts = list(windows(text, 7))
    assert "".join(parts) == text and len(parts) > 10
    assert all(not a[-1].isspace() and b[0] == " " for a, b in zip(parts, parts[1:]))


def test_memo_forgets_and_still_answers():
    memo = Memo(lambda new: map(str.upper, new), limit=3)
    texts = ["a b c d", "e f a", "a b", None, "g h i j k"]
    for _ in range(2):
        out = [""] * len(texts)
        for i, found in encode_texts(texts, memo, segments, size=4):
            out[i] += "".join(found)
        assert out == ["A B C D", "E F A", "A B", "", "G H I J K"]


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = ByteBpe(path)
    draw = random.Random(4)
    for text in ["".join(draw.choices("ab 'sté漢\n\t0.\x1c\x85 ", k=60)) for _ in range(300)]:
        assert own.encode(text) == library.encode_ordinary(text)
    rows = decode_documents(encode_documents(odd_docs(spark))).select("text", "token_ids", "decoded").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_documents(no_docs(spark)).count() == 0


def test_token_counts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    texts = [t for _, t in ODD_TEXTS] + [" ", "  ", "a ", " a", "a  b", "▁", "a ▁ b▁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_tokens(docs).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(text)), len(text.encode())), repr(text[:40])
        assert row.over_limit == (row.n_tokens > 4096)
    assert count_tokens(no_docs(spark)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_packing_places_every_token_once_with_little_padding(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([1, 3, 60, 500, 1500, 2048, 9000]) + draw.randint(0, 40) for _ in range(draw.randint(0, 60))]
    packed = pack(lengths)
    pieces = sorted((p.doc, p.start, p.length) for window in packed for p in window)
    at = [0] * len(lengths)
    for doc, start, length in pieces:
        assert start == at[doc] and length > 0
        at[doc] += length
    assert at == lengths
    for window in packed:
        total = sum(p.length for p in window)
        assert 2040 <= total <= 2048 or total & (total - 1) == 0


def test_step_groups_hold_the_same_number_of_tokens():
    used = [2048, 2045, 1024, 1024, 512, 512, 512, 256, 256]
    assert step_groups(used, 2048, 2048) == [0, 1, 2, 2, 3, 3, 3, 3, 3]


def test_packed_ids_are_those_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    docs = odd_docs(spark).where("doc_id is null or doc_id <> 5")
    found = {}
    for row in pack_documents(docs).orderBy("doc_id", "start").collect():
        found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.ids)
    for doc_id, text in ODD_TEXTS:
        if doc_id != 5:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert found[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    assert pack_documents(no_docs(spark)).count() == 0


def test_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, prose(i, 20 + 37 * i)) for i in range(60)], "doc_id long, text string")
    ends = {}
    for row in pack_documents(docs).orderBy("sequence_id", "offset").collect():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
