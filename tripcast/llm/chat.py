"""Chat formatting on token level: markers are reserved ids, so no text can imitate them.

Role and text of a turn are encoded separately and joined by reserved ids, which no encoder gives out. The loss
mask is the running sum of +1 where learnt text starts and -1 after it. The formatted text is safe as well:
control strings that occur in a role or text are escaped there, and reading back undoes exactly that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.packing import byte_level_encoder, default_ranks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = (TURN, TEXT, END)
#: Strings that steer a model in this or another common template. Each starts with a character that does not
#: occur again in it, so that occurrences never overlap.
CONTROL = (*MARKERS, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
LEARNT = "assistant"

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)
_CONTROL = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string, escaped or not."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def turn_batches(batches: Iterator[pa.RecordBatch], ranks: str, learnt: str) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(ranks)
    turn, text, end = (encoder.top + 1 + i for i in range(3))
    for batch in batches:
        ids, masks, formatted = [], [], []
        for role, said in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            parts = [escape(role or ""), escape(said or "")]
            a, b = (encoder.encode(x, special=False) for x in parts)
            ids.append(np.concatenate(([turn], a, [text], b, [end])).astype(np.int32))
            step = np.zeros(len(ids[-1]) + 1, np.int8)
            if role == learnt:  # the end marker is learnt too: the model has to stop
                step[len(a) + 2], step[-1] = 1, -1
            masks.append(np.cumsum(step[:-1], dtype=np.int8))
            formatted.append(TURN + parts[0] + TEXT + parts[1] + END)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "nth")), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8())), pa.array(formatted, pa.string())],
            ["conv_id", "nth", "input_ids", "loss_mask", "formatted"],
        )


def format_conversations(rows: DataFrame, ranks: str | None = None, learnt: str = LEARNT) -> DataFrame:
    """The turns of every conversation as tokens, text and loss mask, in order.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored. Returns one row per turn, so that a
    conversation of any length fits: conv_id, nth (from 0, by turn, NULL first; ties by role and text; repeated
    rows stay repeated), input_ids, loss_mask (1 for the texts of role ``learnt`` and their end markers),
    formatted, token_start (tokens of the conversation before this turn). NULL roles and texts count as empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select("conv_id", "role", "text", (F.row_number().over(order) - 1).alias("nth"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    turns = numbered.mapInArrow(
        partial(turn_batches, ranks=ranks or default_ranks(), learnt=learnt),
        f"conv_id {kind}, nth int, input_ids array<int>, loss_mask array<tinyint>, formatted string",
    )
    before = Window.partitionBy("conv_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return turns.withColumn("token_start", F.coalesce(F.sum(F.size("input_ids")).over(before), F.lit(0)))


def digest_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(ranks)
    top = encoder.top
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def text(ids: np.ndarray) -> str:
        return unescape(encoder.fast.decode_bytes(ids.tolist()).decode())

    def finished(done: list) -> pa.RecordBatch:
        columns = zip(*((c, n, a.hexdigest(), m, b.hexdigest(), f) for c, n, a, m, b, f in done), strict=True)
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

    now, kind = None, None
    for batch in batches:
        kind, done = batch.column("conv_id").type, []
        columns = [batch.column(c) for c in ("input_ids", "loss_mask")]
        for conv, ids, mask, shown in zip(batch.column("conv_id").to_pylist(), *columns, batch.column("formatted").to_pylist(), strict=True):
            if now is None or now[0] != conv:
                done += [now] if now else []
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
            marks = np.flatnonzero(ids > top)
            role, said = text(ids[marks[0] + 1 : marks[1]]), text(ids[marks[1] + 1 : marks[2]])
            loss = text(ids[(mask > 0) & (ids <= top)])
            now[1] += 1
            now[2].update(f"{role}\n{said}\n".encode())
            now[3] += len(loss)
            now[4].update(loss.encode())
            now[5] += len(shown)
        if done:
            yield finished(done)
    if now:
        yield finished([now])


def conversation_digests(formatted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Read formatted turns back from their tokens: one row of sizes and digests per conversation.

    turns_sha256 covers role, line feed, text, line feed of each turn; loss_sha256 all text under the loss mask.
    Turns pass in order through running digests, so no conversation is held as a whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "nth", "input_ids", "loss_mask", "formatted")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "nth")
        .mapInArrow(
            partial(digest_batches, ranks=ranks or default_ranks()),
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
