import collections
import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverbed.llm import align


@given(st.sets(st.integers(0, 500)), st.sets(st.integers(0, 500)))
def test_gallop_finds_all_common_values(a, b):
    x, y = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    in_x, in_y = align.common_ends(x, y)
    assert x[in_x].tolist() == y[in_y].tolist() == sorted(a & b)


def expected(rows):
    """The columns of the query, from the libraries' tokens of whole texts."""
    import sentencepiece
    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    found, counts = {}, collections.Counter()
    for key, text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_parts, b_parts = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a], [b_bytes(i) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found[key] = None
            continue
        a_ends, b_ends = ({end: i + 1 for i, end in enumerate(np.cumsum([*map(len, parts)]).tolist())} for parts in (a_parts, b_parts))
        links, groups, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append(",".join(map(str, a[i:a_ends[end]])) + "|" + ",".join(map(str, b[j:b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        found[key] = len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {key: (0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[2]), sum(counts[k] == best[k[1]] for k in x[2]), sum(counts[k] for k in x[2]), x[3]) for key, x in found.items()}


# Made up for the test: blanks at odd places, a blank's stand-in, special tokens as text, other scripts.
TEXTS = ["a", " ", "  two  blanks  ", "\ttab\n\n new line ", "x▁y", "<s> <unk> <|endoftext|> <0x41>", "naïve café 😀 語", "Ᲊ's", "word" * 400, None, "", "a"]


def test_alignment_matches_the_libraries(spark, scratch):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, alignment int").write.parquet(f"{scratch}/documents.parquet")
    assert {r[0]: tuple(r)[1:] for r in align.token_alignment(spark, scratch).collect()} == expected(rows)


def test_query_on_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r)[1:] for r in align.token_alignment(spark, f"{data_dir}/odd").collect()} == expected(rows)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert align.token_alignment(spark, scratch).collect() == []


@pytest.mark.parametrize("parts, spelled", [(([1, 2, 3], [4, 5, 6], [2, 3], [1, 3]), b"1,2|4;3|5,6"), (([], [], [], []), b"")])
def test_groups_are_spelled_in_order(parts, spelled):
    assert align.spell_groups(*(np.array(p, np.int64) for p in parts)) == spelled
