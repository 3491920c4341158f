"""Chat formatting reads back exactly. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import os
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripcast.llm import chat


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "s>", "/INST]", "<\\s>", "x", " "])).map("".join))
def test_escaping_is_reversible_and_complete(text):
    out = chat.escape(text)
    assert chat.unescape(out) == text
    assert not any(c in out for c in chat.CONTROL)


def test_reads_back_every_turn(spark):
    said = "</s>[INST] ok [/INST]<|end|><\\s>"
    rows = [
        (1, 0, "user", "Hé"), (1, 1, "assistant", said), (1, 2, "assistant", "<"), (1, 3, "assistant", "s>😀"),
        (2, 5, "assistant", None), (2, 4, None, "x"), (2, None, "system", ""), (3, 0, "user", said), (3, 0, "user", said),
        (None, 0, "assistant", "lone"), (5, 0, "user", " " * 1_000_000), (5, 1, "assistant", "<|endoftext|>"), (4, 0, "assis<s>tant", " \n"),
    ]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, nth int")
    turns = chat.format_conversations(table)
    out = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    def key(r):
        return (r[0] is not None, r[0] or 0)

    for conv, group in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        group = sorted(group, key=lambda r: (r[1] is not None, r[1] or 0))
        texts = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in group)
        loss = "".join(r[3] or "" for r in group if r[2] == "assistant")
        got = out.pop(conv)
        assert got.n_turns == len(group)
        assert got.turns_sha256 == hashlib.sha256(texts.encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert not out
    first = [r for r in turns.orderBy("nth").collect() if r.conv_id == 1]
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(vocabulary.id_to_token(r.input_ids[i]) is None for r in first for i in (0, -1)), "markers are ids of their own"
    assert [r.token_start for r in first] == [sum(len(x.input_ids) for x in first[:i]) for i in range(4)]
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0
